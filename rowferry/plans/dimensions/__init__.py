"""Tables derived from the dimensions for downstream consumers."""
