"""Restartable pipelines that span multiple layers: the daily run and the backfill."""
