"""Parsing and validation of raw records into typed change events."""
