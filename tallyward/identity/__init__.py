"""Patient record linkage and de-identified exports."""
