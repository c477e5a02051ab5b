"""Last-write-wins deduplication, implemented as an aggregation.

Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task and
redelivered rows do not need to be removed first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimised for aggregates that select string values.

    Spark uses sort-based aggregation for these. Keys usually share a table name prefix, so leading
    with a hash speeds up the sort by resolving nearly every comparison on the first column.
    """
    return (
        rows.groupBy(F.hash(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per `keys`, ordered by the `order` columns. The remaining columns break ties."""
    tiebreakers = [column for column in rows.columns if column not in (*keys, *order)]
    return aggregate_by_key(
        rows, keys, F.max(F.struct(*order, *tiebreakers)).alias("_last")
    ).selectExpr(*keys, "_last.*")
