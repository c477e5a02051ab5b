"""Data sources: Parquet files, Kafka topics and a configuration database."""
