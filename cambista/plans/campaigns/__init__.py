"""Campaign fundraising reports in USD."""
