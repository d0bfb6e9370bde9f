"""Time-series analysis of stored readings."""
