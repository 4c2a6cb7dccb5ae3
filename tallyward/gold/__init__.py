"""Reporting marts over the silver tables."""
