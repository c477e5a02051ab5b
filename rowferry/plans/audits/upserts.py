"""Upsert audits: the feed's effect on the tables, and conflicts under last-write-wins by arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.functions.text import join_names
from rowferry.functions.times import event_time
from rowferry.operators.latest import latest, aggregate_by_key
from rowferry.operators.routing import deduplicate_writes, to_cells, writes
from rowferry.operators.rows import get_row_changes
from rowferry.operators.rules import snapshot_rules
from rowferry.operators.sequences import count_value_changes
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import (
    ARRIVAL_ORDER,
    CELL_KEY_COLUMNS,
    POSITION_COLUMNS,
    ROW_KEY_COLUMNS,
)


def _read_feed_writes(inputs: Inputs) -> DataFrame:
    return writes(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )


def compute_column_completeness(routed_writes: DataFrame) -> DataFrame:
    """Count, per sink column, the rows where it ends up set, cleared, never sent, or set only by an older write."""
    cells = to_cells(routed_writes, *ARRIVAL_ORDER).select(
        *CELL_KEY_COLUMNS, *ARRIVAL_ORDER, F.col("val").isNotNull().alias("is_set")
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    latest_first_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy(arrival.desc())
    ranked = latest(cells, CELL_KEY_COLUMNS, ARRIVAL_ORDER).withColumns(
        {
            "is_older": F.rank().over(latest_first_window) > 1,
            "stands_for_row": F.row_number().over(latest_first_window) == 1,
        }
    )
    column_stats = ranked.groupBy("sink_table", "col").agg(
        F.expr("count_if(is_set) AS rows_set"),
        F.expr("count_if(NOT is_set) AS rows_cleared"),
        F.expr("count_if(is_set AND is_older) AS rows_carried"),
        F.expr("count_if(stands_for_row) AS rows_counted"),
    )
    never_sent_sql = "sum(rows_counted) OVER (PARTITION BY sink_table) - rows_set - rows_cleared AS rows_never_sent"
    return column_stats.selectExpr(
        "sink_table", "col", "rows_set", "rows_cleared", never_sent_sql, "rows_carried"
    )


def upsert_null_vs_absent(spark: SparkSession, data: Locations) -> DataFrame:
    """Measure each dimension column's completeness after the upserts, separating explicit nulls from absent values.

    `rows_carried` counts the values that full-row overwrites would have lost.
    """
    return compute_column_completeness(_read_feed_writes(Inputs(spark, data)))


def find_effective_writes(
    stored: DataFrame, feed: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the writes that change at least one cell, with their `changed_columns`."""
    changed_columns_sql = "array_join(filter(columns, (name, i) -> before[i] IS DISTINCT FROM after[i]), ',') AS changed_columns"
    return get_row_changes(feed, rules, stored).selectExpr(
        *POSITION_COLUMNS, *ROW_KEY_COLUMNS, changed_columns_sql
    )


def upsert_skip_unchanged(spark: SparkSession, data: Locations) -> DataFrame:
    """Skip no-op upserts, returning only the writes that change a routed column.

    Applying only these to the existing tables produces the same values as applying all writes.
    """
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    return find_effective_writes(
        inputs.read("dim_store"), inputs.read("change_feed"), rules
    )


def compute_net_changes(stored: DataFrame, routed_writes: DataFrame) -> DataFrame:
    """Return each written row's write count, the columns whose final value differs from `stored`, and the outcome.

    Every write contains its key column exactly once, so counting those cells gives the write count.
    """
    written_cells = to_cells(
        deduplicate_writes(routed_writes, "key_column"), *ARRIVAL_ORDER, "key_column"
    )
    compared_cells = aggregate_by_key(
        written_cells.unionByName(stored, allowMissingColumns=True),
        CELL_KEY_COLUMNS,
        F.max_by("val", F.struct(*ARRIVAL_ORDER)).alias("final_val"),
        F.expr("max(val) FILTER (WHERE arrived_at IS NULL) AS stored_val"),
        F.expr("bool_or(arrived_at IS NULL) AS is_stored"),
        F.expr("count_if(col = key_column) AS writes"),
    )
    row_stats = compared_cells.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sum("writes").alias("writes"),
        F.bool_or("is_stored").alias("is_stored"),
        F.expr(
            "collect_list(col) FILTER (WHERE final_val IS DISTINCT FROM stored_val) AS changed"
        ),
    )
    return row_stats.filter("writes > 0").select(
        *ROW_KEY_COLUMNS,
        "writes",
        join_names(F.col("changed")).alias("changed_columns"),
        F.expr(
            "if(is_stored, if(size(changed) > 0, 'updated', 'unchanged'), 'inserted') AS outcome"
        ),
    )


def store_net_changes(spark: SparkSession, data: Locations) -> DataFrame:
    """Report which dimension rows the feed inserted, updated or left unchanged, for downstream consumers.

    Only the net effect counts: a value that was changed and then reverted is unchanged.
    """
    inputs = Inputs(spark, data)
    return compute_net_changes(inputs.read("dim_store"), _read_feed_writes(inputs))


def find_key_collisions(routed_writes: DataFrame) -> DataFrame:
    """Find the rows written by multiple sources (database and table), and count how often the source changed."""
    source_stats = count_value_changes(
        routed_writes,
        ROW_KEY_COLUMNS,
        ARRIVAL_ORDER,
        F.struct("source_db", "source_table"),
    )
    return source_stats.filter("values > 1").selectExpr(
        *ROW_KEY_COLUMNS,
        "values AS origins",
        "records AS writes",
        "switches AS takeovers",
        "last.source_db AS last_db",
        "last.source_table AS last_table",
    )


def key_collisions(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the dimension rows that different databases or source tables write to with the same primary key."""
    return find_key_collisions(_read_feed_writes(Inputs(spark, data)))


def key_shard_moves(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the message keys that appear on more than one shard, without reading message bodies.

    A broker guarantees ordering only within a shard, so changes to these rows can arrive out of
    order. `moves` counts the records whose shard differs from that of the key's previous record.
    """
    keyed_records = (
        Inputs(spark, data).read("change_feed").filter("msg_key IS NOT NULL")
    )
    multi_shard_keys = count_value_changes(
        keyed_records, ["msg_key"], ARRIVAL_ORDER, F.col("shard")
    ).filter("values > 1")
    return multi_shard_keys.selectExpr(
        "msg_key",
        "values AS shards",
        "records",
        "switches AS moves",
        "last AS last_shard",
    )


def find_stale_cells(routed_writes: DataFrame) -> DataFrame:
    """Find the cells whose last write to arrive is older than, and differs from, the latest write by event time."""
    with_event_time = routed_writes.withColumn(
        "second", F.unix_seconds(event_time(F.col("ts")))
    )
    write_struct = F.struct("val", "second", "shard")
    latest_writes = aggregate_by_key(
        to_cells(with_event_time, *ARRIVAL_ORDER, "second"),
        CELL_KEY_COLUMNS,
        F.max_by(write_struct, F.struct(*ARRIVAL_ORDER)).alias("kept"),
        F.max_by(write_struct, F.struct("second", *ARRIVAL_ORDER)).alias("newest"),
    )
    return latest_writes.filter(
        "kept.second < newest.second AND kept.val IS DISTINCT FROM newest.val"
    ).selectExpr(
        *CELL_KEY_COLUMNS,
        "kept.val AS kept_val",
        "newest.val AS newest_val",
        "newest.second - kept.second AS seconds_behind",
        "kept.shard = newest.shard AS same_shard",
    )


def stale_overwrites(spark: SparkSession, data: Locations) -> DataFrame:
    """Find the cells left stale because a late-arriving change overwrote a newer one."""
    return find_stale_cells(_read_feed_writes(Inputs(spark, data)))
