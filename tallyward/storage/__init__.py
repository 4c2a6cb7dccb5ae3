"""Tables with atomic writes, and the shared storage that backs them."""
