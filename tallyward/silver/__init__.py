"""Silver layer: conformed tables for both hospitals, with global keys, history and quarantine flags."""
