"""Streaming metrics and alerts per rate provider."""
