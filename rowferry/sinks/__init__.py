"""Output sinks: Parquet tables with atomic commits, catalog tables and external stores."""
