"""Parquet input source."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowferry.files import Location
from rowferry.sources.schemas import SCHEMAS

# Per-core limit on micro-batch size, so a backlog is processed in batches that fit the cluster.
BATCH_BYTES_PER_CORE = 256 << 20
# By default, a file stream silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class ParquetSource:
    """Reads a Parquet file or directory. Micro-batches are limited by size unless `files_per_batch` is set."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[kind]).parquet(self.path)

    def stream(self, spark: SparkSession, kind: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[kind]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        if Location(spark, self.path).is_file():
            # File streams accept only directories and globs, so use a glob that matches just this file.
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)
