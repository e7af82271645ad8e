"""Value peso donations in dollars against a moving exchange rate, on Spark tables and streams."""

__version__ = "0.1.0"
