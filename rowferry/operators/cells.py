"""Dimension tables modelled as versioned cells, so column-level upserts can be computed as an aggregation.

Each cell carries the version stamp of the write that set it, and the highest stamp wins. The result is
therefore independent of write order, batching and duplicates. Cells that predate the feed have no
arrival time and are superseded by any write. A row deletion is a tombstone cell with a null `col`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import empty_as_null
from rowferry.functions.times import event_time
from rowferry.operators.latest import latest
from rowferry.operators.routing import to_cells
from rowferry.sources.schemas import (
    ARRIVAL_ORDER,
    CELL_KEY_COLUMNS,
    RECORD_SCHEMA,
    ROW_KEY_COLUMNS,
    SCHEMAS,
)

STAMPED_SCHEMA = f"{SCHEMAS['dim_store']}, {RECORD_SCHEMA}"

_STAMP_COLUMNS = ("written_at", *ARRIVAL_ORDER)
STAMP = f"struct(arrived_at IS NOT NULL, {', '.join(_STAMP_COLUMNS)})"


@dataclass(frozen=True)
class UpsertPolicy:
    """Controls how writes are applied. By default the latest arrival wins and deletes are treated as upserts.

    `by_event_time` orders writes by event time instead, falling back to arrival time if it is missing.
    `apply_deletes` makes a write of type ``delete`` remove its row.
    """

    by_event_time: bool = False
    apply_deletes: bool = False


def stamp_stored(stored_cells: DataFrame) -> DataFrame:
    """Add null arrival columns to cells that originate outside the feed, such as in existing tables."""
    null_arrival_exprs = (
        "timestamp(NULL) AS arrived_at",
        "bigint(NULL) AS shard",
        "bigint(NULL) AS log_offset",
    )
    return stored_cells.selectExpr(
        *CELL_KEY_COLUMNS, "val", "written_at", *null_arrival_exprs
    )


def stamp_writes(writes: DataFrame, policy: UpsertPolicy = UpsertPolicy()) -> DataFrame:
    """Convert `writes` to versioned cells. `written_at` is the timestamp that `policy` orders them by."""
    written_at = (
        F.coalesce(event_time(F.col("ts")), "arrived_at")
        if policy.by_event_time
        else F.col("arrived_at")
    )
    timestamped = writes.withColumn("written_at", written_at)
    if not policy.apply_deletes:
        return to_cells(timestamped, "written_at", *ARRIVAL_ORDER)
    cells_or_tombstone = (
        "explode_outer(if(change_type = 'delete', NULL, payload)) AS (col, val)"
    )
    cells = timestamped.selectExpr(
        *ROW_KEY_COLUMNS, "written_at", *ARRIVAL_ORDER, cells_or_tombstone
    )
    return cells.withColumn("val", empty_as_null(F.col("val")))


def winning_cells(stamped: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each cell and row tombstone in each `per` group. Nulls overwrite older values."""
    flagged = stamped.selectExpr("*", "arrived_at IS NOT NULL AS _is_write")
    return latest(
        flagged, [*per, *CELL_KEY_COLUMNS], ["_is_write", *_STAMP_COLUMNS]
    ).drop("_is_write")


def drop_deleted_cells(latest_cells: DataFrame) -> DataFrame:
    """Drop cells that are older than their row's tombstone, keeping the tombstone itself.

    Each window partition holds one cell per column, regardless of how many writes the row has received.
    """
    deleted_expr = f"max(if(col IS NULL, {STAMP}, NULL)) OVER (PARTITION BY sink_table, pk) AS deleted"
    return (
        latest_cells.selectExpr("*", deleted_expr)
        .filter(f"deleted IS NULL OR {STAMP} >= deleted")
        .drop("deleted")
    )


def filled(cells: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the non-null cells with `extra_columns`, dropping their version stamps."""
    return cells.filter("val IS NOT NULL").selectExpr(
        *CELL_KEY_COLUMNS, "val", *extra_columns
    )


def pivot(latest_cells: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Pivot one sink's cells into rows, aliasing the primary key to `key` and each of `columns` to its mapped name."""
    value_cols = [
        F.max(F.when(F.col("col") == col, F.col("val"))).alias(name)
        for col, name in columns.items()
    ]
    key_col = F.col("pk").alias(key)
    return (
        latest_cells.groupBy(key_col).agg(*value_cols)
        if value_cols
        else latest_cells.select(key_col).distinct()
    )


def to_row_images(latest_cells: DataFrame) -> DataFrame:
    """Aggregate each dimension row's non-null cells (one per column) into the map column `image`."""
    image = F.expr(
        "map_from_entries(collect_list(struct(col, val)) FILTER (WHERE val IS NOT NULL)) AS image"
    )
    return latest_cells.groupBy(*ROW_KEY_COLUMNS).agg(image)
