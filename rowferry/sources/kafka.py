"""Kafka input source. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import decode_utf8

# Per-core limit on micro-batch size, so a backlog is processed in batches that fit the cluster.
BATCH_RECORDS_PER_CORE = 1_000_000
# Spark's sentinel value for the earliest offset of a partition.
_EARLIEST = -2

# Select expressions that project a decoded Kafka record onto the schema of each log input.
_LOG_COLUMNS = {
    "keyed_changelog": (
        "topic",
        "shard",
        "log_offset",
        "arrived_at",
        "msg_key",
        "msg_value",
    ),
    "change_feed": (
        "shard",
        "log_offset",
        "arrived_at",
        "msg_key",
        "msg_value AS body",
    ),
    "rule_changes": (
        "if(shard = 0, log_offset, raise_error('the topic of rule changes must have a single partition')) AS seq",
        "arrived_at",
        "msg_value AS body",
    ),
}


@dataclass(frozen=True)
class Broker:
    """Connection config for a Kafka cluster. `settings` holds extra client properties, e.g. for authentication.

    `connector` is the name of the Spark data source format.
    """

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name}": value
            for name, value in {
                **self.settings,
                "bootstrap.servers": self.servers,
            }.items()
        }


@dataclass(frozen=True)
class KafkaSource:
    """Reads committed records from the comma-separated `topics`. Streams use `group` as the consumer group ID.

    Spark tracks stream progress in the checkpoint rather than on the broker, so `starting_offsets`
    (in Spark's JSON format) applies only on the first run.
    """

    broker: Broker
    topics: str
    group: str | None = None
    starting_offsets: str = "earliest"
    partitions: int = 0

    def starting_at(self, start_offsets: Mapping[int, int]) -> Self:
        """Return a copy that seeks to `start_offsets`, reading unlisted partitions from the earliest offset.

        Spark requires an offset for every partition. Set `partitions` to the total count if the last may be unlisted.
        """
        num_partitions = max(self.partitions, max(start_offsets) + 1)
        offsets = {
            str(partition): start_offsets.get(partition, _EARLIEST)
            for partition in range(num_partitions)
        }
        return replace(
            self,
            starting_offsets=json.dumps(dict.fromkeys(self.topics.split(","), offsets)),
        )

    def _options(self, spark: SparkSession) -> dict[str, str]:
        return self.broker.client_options() | {
            "subscribe": self.topics,
            "kafka.isolation.level": "read_committed",
            # Allow a skewed Kafka partition to be split across multiple tasks.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        return decode_records(
            spark.read.load(format=self.broker.connector, **self._options(spark)), kind
        )

    def stream(self, spark: SparkSession, kind: str) -> DataFrame:
        options = self._options(spark) | {
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(
                BATCH_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
            ),
        }
        if self.group:
            options["kafka.group.id"] = self.group
        return decode_records(
            spark.readStream.load(format=self.broker.connector, **options), kind
        )


def decode_records(kafka_df: DataFrame, kind: str) -> DataFrame:
    """Decode raw Kafka records into the schema of the input `kind`, preserving null keys and values."""
    if kind not in _LOG_COLUMNS:
        raise ValueError(f"{kind} is no log, so it can't be read from a topic")
    decoded_df = kafka_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("shard"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("arrived_at"),
        decode_utf8(F.col("key")).alias("msg_key"),
        decode_utf8(F.col("value")).alias("msg_value"),
    )
    return decoded_df.selectExpr(*_LOG_COLUMNS[kind])
