"""Trends, climate summaries and comparisons, mostly over one observation per city and day."""
