"""Extraction from hospital sources into the landing zone, driven by a control table."""
