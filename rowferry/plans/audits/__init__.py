"""Data quality audits for the change feed and the tables built from it."""
