"""Data quality checks for messages, archived donations and provider polls."""
