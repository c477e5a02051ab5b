"""Keyed changelogs: each value fully replaces its key's previous value, and a null value (tombstone) deletes it."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.json_text import (
    TEXT,
    to_json_object,
    parse_object,
    to_sorted_json,
)
from rowferry.functions.times import micros_between
from rowferry.operators.cells import drop_deleted_cells, to_row_images
from rowferry.operators.joins import lookup
from rowferry.operators.latest import latest, aggregate_by_key
from rowferry.operators.sequences import with_previous_non_null
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS

TOPIC_KEY = ("topic", "msg_key")


def last_per_key(records: DataFrame) -> DataFrame:
    """Return the latest record per key. Tombstones are kept so an older value read later can't restore a key."""
    return latest(records.filter("msg_key IS NOT NULL"), TOPIC_KEY, ARRIVAL_ORDER)


def drop_tombstones(latest_records: DataFrame) -> DataFrame:
    return latest_records.filter("msg_value IS NOT NULL")


def with_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add `fields`, a struct of the given `msg_value` fields as strings, or null if the value is not a JSON object."""
    return records.withColumn(
        "fields", parse_object("msg_value", dict.fromkeys(field_names, TEXT))
    )


def message_columns(
    keys: Sequence[str], values: Sequence[str], deleted: Column
) -> list[Column]:
    """Encode a row as the JSON objects `msg_key` and `msg_value`, or as a tombstone where `deleted` is true."""
    value = F.when(deleted, None).otherwise(to_json_object(*values))
    return [to_json_object(*keys).alias("msg_key"), value.alias("msg_value")]


def decode_messages(
    messages: DataFrame, key_schema: StructType, value_schema: StructType
) -> DataFrame:
    """Decode messages into `msg_key` and the columns of both schemas. Values that fail to cast become null."""
    parsed = with_fields(messages, value_schema.names).withColumn(
        "key_fields", parse_object("msg_key", dict.fromkeys(key_schema.names, TEXT))
    )
    columns = [
        F.col(struct_name)[field.name].try_cast(field.dataType).alias(field.name)
        for struct_name, schema in (
            ("key_fields", key_schema),
            ("fields", value_schema),
        )
        for field in schema
    ]
    return parsed.select("msg_key", *columns)


def compact(records: DataFrame, tombstone_retention: timedelta) -> DataFrame:
    """Compact the log to the latest record per key, with a count of the records it `superseded`.

    A tombstone is retained until it is more than `tombstone_retention` older than its topic's latest
    record, so consumers with less lag than that still see the deletion.
    """
    keyed_records = records.filter("msg_key IS NOT NULL").distinct()
    last = F.max_by(
        F.struct("msg_value", *POSITION_COLUMNS, "arrived_at"), F.struct(*ARRIVAL_ORDER)
    )
    compacted = aggregate_by_key(
        keyed_records,
        TOPIC_KEY,
        last.alias("last"),
        (F.count("*") - 1).alias("superseded"),
    )
    topic_ends = records.groupBy("topic").agg(F.max("arrived_at").alias("topic_end"))
    age_micros = micros_between(F.col("last.arrived_at"), F.col("topic_end"))
    return (
        lookup(compacted, topic_ends, ["topic"], ["msg_key"])
        .filter(
            F.col("last.msg_value").isNotNull()
            | (age_micros <= tombstone_retention // timedelta(microseconds=1))
        )
        .select(*TOPIC_KEY, "last.*", "superseded")
    )


def to_retract_stream(records: DataFrame) -> DataFrame:
    """Expand each record into retract stream rows (`row_kind` and `image`) for stateless consumers."""
    wrapped = records.filter("msg_key IS NOT NULL").select(
        *TOPIC_KEY, *ARRIVAL_ORDER, F.struct("msg_value").alias("sent")
    )
    with_previous = with_previous_non_null(
        wrapped, TOPIC_KEY, ARRIVAL_ORDER, {"sent": "previous"}
    )
    images = with_previous.selectExpr(
        "topic",
        *POSITION_COLUMNS,
        "msg_key",
        """stack(2,
            if(sent.msg_value IS NULL, 'delete', 'update_before'), previous.msg_value,
            if(previous.msg_value IS NULL, 'insert', 'update_after'), sent.msg_value) AS (row_kind, image)""",
    )
    return images.filter("image IS NOT NULL")


def to_dimension_messages(latest_cells: DataFrame) -> DataFrame:
    """Build one message per dimension row, using its sink table as the topic. Deleted rows become tombstones."""
    image = F.col("image")
    return to_row_images(drop_deleted_cells(latest_cells)).select(
        F.col("sink_table").alias("topic"),
        to_json_object("pk").alias("msg_key"),
        F.when(F.size(image) > 0, to_sorted_json(F.map_entries(image))).alias(
            "msg_value"
        ),
    )
