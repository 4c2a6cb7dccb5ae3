"""Maintenance jobs whose only input is a persistent warehouse: SQL views, compaction and retention."""
