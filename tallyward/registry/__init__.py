"""Validation of hospital providers against the National Provider Identifier (NPI) registry."""
