"""Building, merging into and maintaining dimension tables."""
