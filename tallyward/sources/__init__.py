"""Readers for raw tables, landing files, CSV files, databases and the provider registry."""
