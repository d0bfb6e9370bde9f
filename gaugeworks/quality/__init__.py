"""Data quality rules, labels and reports."""
