"""Time travel: daily store versions and point-in-time table snapshots."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.functions.times import utc_day
from rowferry.operators.catalog import collect_columns
from rowferry.operators.cells import (
    STAMP,
    filled,
    stamp_stored,
    stamp_writes,
    winning_cells,
)
from rowferry.operators.latest import aggregate_by_key
from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.snapshots import SinkTables
from rowferry.sinks.store import DimensionStore
from rowferry.sizes import collect_bounded
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import CELL_KEY_COLUMNS, POSITION_COLUMNS, ROW_KEY_COLUMNS
from rowferry.workspace import materialize, new_workspace_dir

DEFAULT_AS_OF_TIME = datetime(2024, 3, 11, tzinfo=UTC)


def get_daily_versions(store: DimensionStore) -> dict[str, int]:
    """Map each loaded day to its end-of-day version of `store`, for use with `cells` or `restore`."""
    return {
        commit.notes["day"]: commit.version
        for commit in store.versions.log.lineage()
        if "day" in commit.notes
    }


def _compute_daily_checksums(feed: DataFrame) -> dict[str, int]:
    """Compute a checksum of the log positions for each UTC day, without reading record bodies."""
    checksums = feed.groupBy(utc_day(F.col("arrived_at")).cast("string")).agg(
        F.sum(F.hash(*POSITION_COLUMNS))
    )
    return dict(collect_bounded(checksums, "days"))


def load_daily_versions(
    feed: DataFrame, rules: DataFrame, store: DimensionStore
) -> None:
    """Commit one version per UTC day with writes, resuming from the first day that is not fully loaded.

    Each commit records checksums for the days it added. If a loaded day receives late data, its
    version and all later ones are rebuilt, preserving their existing data. All days are aggregated and
    written in a single job, then committed in order.
    """
    commits = [
        commit
        for commit in store.versions.log.lineage()
        if commit.added and "day" in commit.notes
    ]
    loaded_checksums = {
        day: checksum
        for commit in reversed(commits)
        for day, checksum in commit.notes["checksums"].items()
    }
    checksums = _compute_daily_checksums(feed)
    start_day = min(
        (day for day in checksums if checksums[day] != loaded_checksums.get(day)),
        default=None,
    )
    if start_day is None:
        return
    pending = {day: checksum for day, checksum in checksums.items() if day >= start_day}

    def build_commit_metadata(day: str) -> dict:
        return {
            "day": day,
            "checksums": {
                date: pending.pop(date) for date in sorted(pending) if date <= day
            },
        }

    since_start_day = F.col("arrived_at") >= datetime.fromisoformat(start_day).replace(
        tzinfo=UTC
    )
    cells = stamp_writes(writes(feed.filter(since_start_day), rules))
    stale_commits = [commit for commit in commits if commit.notes["day"] >= start_day]
    if stale_commits:
        cells = cells.unionByName(store.versions.history().filter(since_start_day))
    daily_cells = winning_cells(
        cells.withColumn("day", utc_day(F.col("arrived_at"))), per=["day"]
    )
    store.versions.merge_in_steps(
        daily_cells,
        "day",
        build_commit_metadata,
        after=stale_commits[-1].parent if stale_commits else None,
    )


def compute_version_counts(store: DimensionStore) -> DataFrame:
    """Count the total rows, non-null cells and rows written that day for each daily version and sink.

    Reads each day's changes once and takes a running sum of the count deltas, which avoids a full scan
    of every version. Assumes at most one cell per row, column and day.
    """
    history = store.versions.history().select(
        *CELL_KEY_COLUMNS,
        utc_day(F.col("arrived_at")).alias("day"),
        F.expr("int(val IS NOT NULL) AS filled"),
    )
    was_non_null = F.lag("filled", default=0).over(
        Window.partitionBy(*CELL_KEY_COLUMNS).orderBy("day")
    )
    cell_deltas = history.repartition(*ROW_KEY_COLUMNS).select(
        "sink_table",
        "day",
        (F.col("filled") - was_non_null).alias("filled"),
        F.lag(F.struct("day"))
        .over(Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("day"))
        .alias("previous"),
    )
    daily_deltas = cell_deltas.groupBy("sink_table", "day").agg(
        F.expr("count_if(previous IS NULL) AS new_rows"),
        F.expr("sum(filled) AS filled"),
        F.expr("count_if(previous.day IS DISTINCT FROM day) AS written"),
    )
    sink_window = Window.partitionBy("sink_table").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "dim_rows": F.sum("new_rows").over(sink_window),
            "filled_cells": F.sum("filled").over(sink_window),
            "next_day": F.lead("day").over(sink_window),
        }
    )
    rows_written = "if(day = version_day, written, 0) AS rows_written"
    return (
        running_totals.withColumn(
            "version_day",
            F.explode(F.lit(sorted(get_daily_versions(store))).cast("array<date>")),
        )
        .filter(
            "(day IS NULL OR day <= version_day) AND (next_day IS NULL OR version_day < next_day)"
        )
        .selectExpr(
            "version_day", "sink_table", "dim_rows", "filled_cells", rows_written
        )
    )


def store_daily_versions(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Load the feed day by day into a versioned copy of the existing tables, keeping earlier versions readable.

    A restarted load resumes after the last committed day, or from an earlier day that received late data.
    Returns the counts for each version and sink.
    """
    inputs = Inputs(spark, data)
    store = DimensionStore(
        spark, output or new_workspace_dir(spark, "store_daily_versions")
    )
    store.seed(inputs.read("dim_store"))
    load_daily_versions(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules")), store
    )
    return compute_version_counts(store)


def get_cells_as_of(
    stored: DataFrame, routed_writes: DataFrame, moment: datetime
) -> DataFrame:
    """Return the non-null cells as of arrival time `moment` (inclusive), each with a `still_current` flag.

    A timezone-naive `moment` is treated as UTC.
    """
    cells = stamp_stored(stored).unionByName(stamp_writes(routed_writes))
    arrived_at = F.col("arrived_at")
    within_cutoff = arrived_at.isNull() | (
        arrived_at <= F.lit(moment.replace(tzinfo=moment.tzinfo or UTC))
    )
    order_key = F.expr(STAMP)
    as_of_value = F.max_by("val", F.when(within_cutoff, order_key))
    final_value = F.max_by("val", order_key)
    values = aggregate_by_key(
        cells,
        CELL_KEY_COLUMNS,
        as_of_value.alias("val"),
        final_value.alias("final_val"),
    )
    return filled(values, "val <=> final_val AS still_current")


def dim_snapshot_as_of(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    moment: datetime = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Write a snapshot of all dimension tables as of `moment` to plain Parquet tables under `output`.

    Returns their non-null cells, flagging whether each has the same value after the whole feed is applied.
    """
    inputs = Inputs(spark, data)
    output = output or new_workspace_dir(spark, "dim_snapshot_as_of")
    routed = writes(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
    cells = materialize(get_cells_as_of(inputs.read("dim_store"), routed, moment))
    SinkTables(spark, f"{output}/tables").replace(cells, collect_columns(cells))
    return cells
