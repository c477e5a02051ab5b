"""Job inputs, resolved by kind. A job declares which inputs it reads, and the caller supplies their locations."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.sources.kafka import KafkaSource
from rowferry.sources.parquet import ParquetSource
from rowferry.sources.schemas import SCHEMAS


class Source(Protocol):
    """Reads the input `kind` with exactly the schema declared in `SCHEMAS[kind]`."""

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        """Read all currently available data as a batch DataFrame."""

    def stream(self, spark: SparkSession, kind: str) -> DataFrame:
        """Read existing and future data as a streaming DataFrame."""


# Either a directory containing each input as ``<kind>.parquet``, or a mapping from kind to Parquet path or `Source`.
Locations = str | Mapping[str, str | Source]


def build_parquet_sources(
    base_dir: str, files_per_batch: int | None = None
) -> dict[str, Source]:
    return {
        kind: ParquetSource(f"{base_dir}/{kind}.parquet", files_per_batch)
        for kind in SCHEMAS
    }


def _start_offset_filter(start_offsets: list[tuple[int, int]]) -> Column:
    """Match records at or after their shard's start offset, using a balanced OR tree that allows predicate pushdown."""
    if len(start_offsets) == 1:
        ((shard, offset),) = start_offsets
        return (F.col("shard") == shard) & (F.col("log_offset") >= offset)
    return _start_offset_filter(start_offsets[::2]) | _start_offset_filter(
        start_offsets[1::2]
    )


class Inputs:
    """Opens the inputs at `locations` lazily, accessing a source only when it is requested."""

    def __init__(self, spark: SparkSession, locations: Locations):
        self.spark = spark
        self._locations = (
            locations
            if isinstance(locations, Mapping)
            else build_parquet_sources(locations)
        )

    def _source(self, kind: str) -> Source:
        if kind not in self._locations:
            raise LookupError(
                f"this job reads {kind}, but no location was given for it"
            )
        location = self._locations[kind]
        return ParquetSource(location) if isinstance(location, str) else location

    def read(self, kind: str) -> DataFrame:
        return self._source(kind).read(self.spark, kind)

    def stream(
        self, kind: str, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream an input from optional per-shard `start_offsets`, using a seek for Kafka and pushdown for files."""
        source = self._source(kind)
        if not start_offsets:
            return source.stream(self.spark, kind)
        if isinstance(source, KafkaSource):
            source = source.starting_at(start_offsets)
        is_unread = ~F.col("shard").isin(list(start_offsets)) | _start_offset_filter(
            sorted(start_offsets.items())
        )
        return source.stream(self.spark, kind).filter(is_unread)
