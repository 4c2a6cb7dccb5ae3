"""Data quality reports on missing, malformed, duplicate and unmatched input data."""
