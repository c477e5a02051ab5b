"""Kafka sink. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

Spark's Kafka sink is not transactional, so a retried task can send duplicates. These are harmless in a
keyed changelog. Keyless messages carry their origin in headers so consumers can deduplicate them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.sources.kafka import Broker

# Use an idempotent producer so that client-level retries do not duplicate or reorder messages.
_PRODUCER_OPTIONS = {"kafka.enable.idempotence": "true", "kafka.acks": "all"}


def encode_records(messages: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Convert `topic`, `msg_key` and `msg_value` to the Kafka sink schema, with `headers` columns as text headers."""
    columns = [
        "topic",
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    ]
    if headers:
        values = {name: F.col(name).cast("string").cast("binary") for name in headers}
        entries = [
            F.struct(F.lit(name).alias("key"), value.alias("value"))
            for name, value in values.items()
        ]
        columns.append(F.array(*entries).alias("headers"))
    return messages.select(columns)


def send_messages(
    messages: DataFrame, broker: Broker, headers: Sequence[str] = ()
) -> None:
    """Send a batch of messages. Ordering is not guaranteed, so a batch should have at most one message per key."""
    options = _PRODUCER_OPTIONS | broker.client_options()
    encode_records(messages, headers).write.save(
        format=broker.connector, mode="append", **options
    )
