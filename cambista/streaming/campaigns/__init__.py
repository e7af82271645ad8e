"""Real-time metrics and alerts per campaign."""
