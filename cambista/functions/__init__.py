"""Column expressions for time, money and JSON payloads, for both batch and streaming queries."""
