"""Reports on the exchange rates quoted by market providers."""
