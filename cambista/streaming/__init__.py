"""Structured Streaming jobs, grouped by domain."""
