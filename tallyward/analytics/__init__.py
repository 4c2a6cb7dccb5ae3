"""Revenue, claim and care reports computed directly from the raw tables."""
