"""Jobs that publish to, consume, archive and deduplicate the raw feeds."""
