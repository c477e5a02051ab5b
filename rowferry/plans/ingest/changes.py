"""Expose the change feed as tables that analysts can query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.times import event_time
from rowferry.operators.envelopes import (
    HEADER_FIELDS,
    to_change_table,
    prefilter_by_keywords,
    parse_bodies,
)
from rowferry.operators.records import drop_redeliveries
from rowferry.sinks.snapshots import publish
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from rowferry.workspace import new_workspace_dir

CHANGE_VIEW = "topic_db"
STREAMING_CHANGE_VIEW = "topic_db_stream"


def register_change_views(
    inputs: Inputs, redelivery_horizon: str | None = None
) -> None:
    """Register the deduplicated output of `to_change_table` as batch and streaming temporary views."""
    # Redeliveries match on all of these columns. Including them allows predicate pushdown through the deduplication.
    dedup_columns = (*HEADER_FIELDS, *ARRIVAL_ORDER)
    table = drop_redeliveries(
        to_change_table(inputs.read("change_feed")), dedup_columns
    )
    table.withColumn("proc_time", F.current_timestamp()).createOrReplaceTempView(
        CHANGE_VIEW
    )
    stream = to_change_table(inputs.stream("change_feed"))
    if redelivery_horizon:
        stream = stream.withWatermark(
            "proc_time", redelivery_horizon
        ).dropDuplicatesWithinWatermark(list(POSITION_COLUMNS))
    else:
        stream = drop_redeliveries(stream)
    stream.createOrReplaceTempView(STREAMING_CHANGE_VIEW)


def change_table_view(
    spark: SparkSession, data: Locations, redelivery_horizon: str | None = None
) -> DataFrame:
    """Register the feed as the typed SQL views ``topic_db`` and ``topic_db_stream``.

    Both have string columns `database`, `table`, `type` and `ts`, string maps `data` and `old`, and
    a processing time. Returns every row of the batch view, with its map sizes and payload ID.

    Streaming queries keep every log position in state. To bound that state, set `redelivery_horizon` to a
    processing-time watermark delay, such as ``1 day``. Records redelivered after that delay appear twice.
    """
    register_change_views(Inputs(spark, data), redelivery_horizon)
    return spark.sql(f"""
        SELECT shard, log_offset, `database` AS source_db, `table` AS source_table, `type` AS change_type, ts,
               nvl2(data, size(data), NULL) AS data_size, nvl2(old, size(old), NULL) AS old_size,
               data['id'] AS data_id
        FROM {CHANGE_VIEW}
    """)


def compute_column_diffs(feed: DataFrame) -> DataFrame:
    """Return one row per update and column whose previous value in `old` differs from the payload value."""
    parsed = parse_bodies(prefilter_by_keywords(feed, ["update"]), with_old=True)
    updates = parsed.filter("is_envelope AND change_type = 'update'").withColumn(
        "changed_at", event_time(F.col("ts"))
    )
    return (
        updates.selectExpr("*", "explode_outer(old) AS (col, old_val)")
        .filter("map_contains_key(data, col) AND old_val IS DISTINCT FROM data[col]")
        .selectExpr(
            *POSITION_COLUMNS,
            "source_db",
            "source_table",
            "data['id'] AS row_id",
            "col",
            "old_val",
            "data[col] AS new_val",
            "changed_at",
        )
        .distinct()
    )


def update_column_diffs(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write an audit log with the old and new value of every column changed by an update."""
    feed = Inputs(spark, data).read("change_feed")
    return publish(
        compute_column_diffs(feed),
        output or new_workspace_dir(spark, "update_column_diffs"),
    )
