"""Batch jobs for keyed changelog topics."""
