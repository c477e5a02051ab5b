"""Jobs that route change feed records to their sinks."""
