"""The main streaming job, which joins donations to quotes and converts them to USD."""
