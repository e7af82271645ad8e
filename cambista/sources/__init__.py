"""I/O for input tables, topics, streaming sinks, versioned tables and working directories."""
