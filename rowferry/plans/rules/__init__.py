"""Jobs that validate, replay and suggest routing rules, and provision their sink tables."""
