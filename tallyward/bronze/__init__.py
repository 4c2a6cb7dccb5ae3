"""Bronze layer: typed but otherwise unmodified tables over the landing files."""
