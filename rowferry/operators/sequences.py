"""Skew-resistant window functions over each key's history.

A plain ``PARTITION BY key ORDER BY time`` sends all rows of a key to one task. Here a hot key is first
split into range buckets, and the window runs per key and bucket. State that crosses bucket boundaries
is computed from one summary row per bucket. Split points are chosen by sampling, but the result is
exact for any choice of split points, and the input rows are shuffled once.

Key comparison is null-safe. The `order` columns must be timestamps, integers or booleans. Rows with
the same key and `order` values are treated as duplicate deliveries of one record.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowferry.sizes import collect_bounded, is_small, get_shuffle_partitions
from rowferry.workspace import materialize

# Columns added by `with_range_buckets`: the key hash, a hot key flag, and the bucket number (hot keys only).
RANGE_BUCKET_COLUMNS = ("_key_hash", "_is_hot", "_piece")

MAX_SPLIT_POINTS = 1 << 14
_SPLIT_POINTS_PER_PARTITION = 16
_SAMPLES_PER_SPLIT_POINT = 4

# A row's global sort key: its key hash followed by its order values, all as integers.
SortKey = tuple[int, ...]


def _sample_sort_keys(df: DataFrame, sort_key: Column) -> list[SortKey]:
    """Sample a few rows per shuffle partition and return their sort keys in order."""
    sample_size = (
        min(
            get_shuffle_partitions(df.sparkSession) * _SPLIT_POINTS_PER_PARTITION,
            MAX_SPLIT_POINTS,
        )
        * _SAMPLES_PER_SPLIT_POINT
    )
    sampled = df.sample(sample_size / max(df.count(), sample_size), seed=0).select(
        sort_key
    )
    return sorted(
        tuple(row[0])
        for row in collect_bounded(sampled, "drawn rows")
        if None not in row[0]
    )


def _choose_split_points(samples: list[SortKey]) -> list[SortKey]:
    """Pick every n-th sample per key as a split point. Keys with more rows get more, even within one timestamp."""
    samples_by_key = (
        list(key_samples) for _, key_samples in groupby(samples, itemgetter(0))
    )
    return [
        point
        for key_samples in samples_by_key
        for point in key_samples[_SAMPLES_PER_SPLIT_POINT::_SAMPLES_PER_SPLIT_POINT]
    ]


def _search_split_points(sort_key: Column, split_points: list[SortKey]) -> Column:
    """Count the sorted `split_points` less than or equal to `sort_key`, using binary search."""
    split_array = F.from_json(F.lit(json.dumps(split_points)), "ARRAY<ARRAY<BIGINT>>")
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(split_points).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(split_array, count + stride) <= sort_key, count + stride
        ).otherwise(count)

    return F.when(sort_key.isNotNull(), F.aggregate(strides, F.lit(0), advance))


def with_range_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `RANGE_BUCKET_COLUMNS` unless already present. Inputs small enough for one task are not split.

    The functions below call this automatically. Buckets stay valid when rows are filtered or the key
    is made more granular, so callers can keep the columns to reuse the buckets across several windows.
    """
    if set(RANGE_BUCKET_COLUMNS) <= set(df.columns):
        return df
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    unbucketed_exprs = ("*", "false AS _is_hot", "int(NULL) AS _piece")
    if is_small(df):
        return hashed.selectExpr(*unbucketed_exprs)

    dtypes = dict(df.dtypes)
    order_values = (
        (
            F.unix_micros(name)
            if dtypes[name] == "timestamp"
            else F.col(name).cast("bigint")
        )
        for name in order
    )
    sort_key = F.array("_key_hash", *order_values)
    materialized = materialize(hashed)
    samples = _sample_sort_keys(materialized, sort_key)
    if max(Counter(samples).values(), default=0) > _SAMPLES_PER_SPLIT_POINT:
        # Duplicates of one record overflow a bucket. They share a sort key and can't be split, so deduplicate them.
        materialized = materialize(
            materialized.dropDuplicates(
                [name for name in dtypes if "map<" not in dtypes[name]]
            )
        )
        samples = _sample_sort_keys(materialized, sort_key)
    split_points = _choose_split_points(samples)
    if not split_points:
        return materialized.selectExpr(*unbucketed_exprs)
    hot_hashes = ", ".join(sorted({f"{point[0]}L" for point in split_points}))
    return (
        materialized.selectExpr("*", f"_key_hash IN ({hot_hashes}) AS _is_hot")
        .withColumn("_place", F.when(F.col("_is_hot"), sort_key))
        .withColumn("_piece", _search_split_points(F.col("_place"), split_points))
        .drop("_place")
    )


def _within_bucket_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*RANGE_BUCKET_COLUMNS, *keys).orderBy(*order)


def _cross_bucket_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_piece")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_hot_buckets(
    bucketed: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return (
        bucketed.filter("_is_hot")
        .groupBy(*reversed(RANGE_BUCKET_COLUMNS), *keys)
        .agg(*aggregates)
    )


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fill_columns: Mapping[str, str],
) -> DataFrame:
    """Deduplicate records and add each given column's last non-null value from earlier records with the same key.

    `fill_columns` maps each input column to its output name. To propagate null values too, as `lag`
    would, wrap the value in a struct.

    Rows with a null `order` provide initial values: they sort first and are excluded from the result.
    """
    bucketed = with_range_buckets(df, keys, order)
    order_sql = ", ".join(order)

    def build_fill_exprs(
        window: WindowSpec, output_names: Mapping[str, str]
    ) -> dict[str, Column]:
        preceding_window = _preceding_rows(window)
        return {
            output_name: F.last(name, ignorenulls=True).over(preceding_window)
            for name, output_name in output_names.items()
        }

    bucket_end_values = (
        F.expr(
            f"max_by(`{name}`, nvl2(`{name}`, struct({order_sql}), NULL)) AS `{name}`"
        )
        for name in fill_columns
    )
    bucket_start_values = build_fill_exprs(
        _cross_bucket_window(keys), {name: name for name in fill_columns}
    )
    seeded = bucketed.unionByName(
        _aggregate_hot_buckets(bucketed, keys, *bucket_end_values).withColumns(
            bucket_start_values
        ),
        allowMissingColumns=True,
    )

    bucket_window = _within_bucket_window(keys, order)
    with_previous = seeded.withColumns(
        build_fill_exprs(bucket_window, fill_columns)
        | {"_previous": F.lag(F.struct(*order)).over(bucket_window)}
    )
    return with_previous.filter(
        f"{order[0]} IS NOT NULL AND _previous IS DISTINCT FROM struct({order_sql})"
    ).drop("_previous")


def with_row_number_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_number_column: str,
    lead_column: str,
) -> DataFrame:
    """Number each key's distinct rows from 1 as `row_number_column`, and add the next `order[0]` as `lead_column`."""
    bucketed = with_range_buckets(df, keys, order)
    cross_bucket_window = _cross_bucket_window(keys)
    bucket_window = _within_bucket_window(keys, order)
    bucket_key = F.struct(*keys, "_piece").alias("_key_piece")
    bucket_summaries = _aggregate_hot_buckets(
        bucketed, keys, F.count("*").alias("_rows"), F.min(order[0]).alias("_start")
    ).select(
        bucket_key,
        F.sum("_rows").over(_preceding_rows(cross_bucket_window)).alias("_rows_before"),
        F.lead("_start").over(cross_bucket_window).alias("_end"),
    )
    numbered = bucketed.select(
        "*",
        bucket_key,
        F.row_number().over(bucket_window).alias(row_number_column),
        F.lead(order[0]).over(bucket_window).alias(lead_column),
    )
    # There are at most two buckets per split point, so `MAX_SPLIT_POINTS` bounds this broadcast for any input size.
    return numbered.join(F.broadcast(bucket_summaries), "_key_piece", "left").select(
        *df.columns,
        (F.coalesce("_rows_before", F.lit(0)) + F.col(row_number_column)).alias(
            row_number_column
        ),
        F.coalesce(lead_column, "_end").alias(lead_column),
    )


def count_value_changes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Count `records`, distinct `values` and value changes (`switches`) per key, and include the `last` value."""
    with_previous = with_previous_non_null(
        df.select(*keys, *order, value.alias("value")),
        keys,
        order,
        {"value": "previous"},
    )
    value_stats = with_previous.groupBy(*keys, "value").agg(
        F.count("*").alias("records"),
        F.expr("count_if(previous != value) AS switches"),
        F.max(F.struct(*order)).alias("last_seen"),
    )
    return value_stats.groupBy(*keys).agg(
        F.sum("records").alias("records"),
        F.count("*").alias("values"),
        F.sum("switches").alias("switches"),
        F.max_by("value", "last_seen").alias("last"),
    )
