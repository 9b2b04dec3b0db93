"""Gold models: the finance marts and their dimension tables."""
