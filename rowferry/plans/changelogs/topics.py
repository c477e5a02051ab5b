"""Batch jobs that convert keyed topics to typed tables, compacted logs, or retract streams for stateless consumers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.operators.changelog import (
    drop_tombstones,
    compact,
    last_per_key,
    to_retract_stream,
    decode_messages,
)
from rowferry.sinks.snapshots import publish
from rowferry.sources.inputs import Inputs, Locations
from rowferry.workspace import new_workspace_dir


def changelog_typed_table(
    spark: SparkSession,
    data: Locations,
    topic: str = "cart_state",
    key_columns: str = "member_id BIGINT, sku_id BIGINT",
    value_columns: str = "qty BIGINT",
) -> DataFrame:
    """Read a keyed topic as a table with the given schema, holding the latest value of each non-deleted key.

    A field that is missing or can't be cast to its type is read as null, and the row is kept.
    """
    records = (
        Inputs(spark, data).read("keyed_changelog").filter(F.col("topic") == topic)
    )
    key_schema = StructType.fromDDL(key_columns)
    value_schema = StructType.fromDDL(value_columns)
    return decode_messages(
        drop_tombstones(last_per_key(records)), key_schema, value_schema
    )


def changelog_compact(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    tombstone_hours: float = 24,
) -> DataFrame:
    """Write each keyed topic compacted to one record per key, retaining recent tombstones for lagging consumers.

    Returns the retained records, each with the number of same-key records it `superseded`.
    """
    compacted = compact(
        Inputs(spark, data).read("keyed_changelog"), timedelta(hours=tombstone_hours)
    )
    return publish(
        compacted,
        output or new_workspace_dir(spark, "changelog_compact"),
        folder_by="topic",
    )


def changelog_retractions(spark: SparkSession, data: Locations) -> DataFrame:
    """Convert keyed upserts and tombstones to a retract stream, so sums can be maintained without per-key state.

    A value for a new key emits an ``insert``; for an existing key it emits an ``update_before`` and an
    ``update_after``. A tombstone for an existing key emits a ``delete`` with the previous value.
    """
    return to_retract_stream(Inputs(spark, data).read("keyed_changelog"))
