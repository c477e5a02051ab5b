"""Capacity planning metrics: ingestion latency, key cardinality and hot keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.functions.times import event_time, utc_day
from rowferry.operators.envelopes import parse_headers
from rowferry.operators.records import deduplicate_records
from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ROW_KEY_COLUMNS

LATENCY_PERCENTILES = (50, 95, 99)
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# 2 ** 14 registers give a standard error below 1% in at most 16 KB per sink and day.
SKETCH_BITS = 14


def estimate_latency_quantiles(feed: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of source-to-broker latency (ms) per source table."""
    latency_ms = F.unix_millis("arrived_at") - F.unix_millis(event_time(F.col("ts")))
    latencies = deduplicate_records(
        parse_headers(feed).filter("is_envelope"),
        "source_table",
        latency_ms.alias("delay"),
    )
    quantiles = F.percentile_approx(
        "delay",
        [percentile / 100 for percentile in LATENCY_PERCENTILES],
        QUANTILE_ACCURACY,
    )
    return (
        latencies.filter("delay IS NOT NULL")
        .groupBy("source_table")
        .agg(
            F.count("*").alias("envelopes"),
            *(
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(LATENCY_PERCENTILES)
            ),
            F.max("delay").alias("max_ms"),
        )
    )


def feed_delay_quantiles(spark: SparkSession, data: Locations) -> DataFrame:
    """Estimate source-to-broker latency per source table."""
    return estimate_latency_quantiles(Inputs(spark, data).read("change_feed"))


def estimate_key_cardinality(routed_writes: DataFrame) -> DataFrame:
    """Return exact write counts and approximate daily and cumulative distinct key counts per sink and day.

    The cumulative count merges the daily HyperLogLog sketches to avoid rescanning keys.
    """
    deduplicated = deduplicate_records(
        routed_writes,
        *ROW_KEY_COLUMNS,
        utc_day(F.col("arrived_at")).alias("arrival_day"),
    )
    daily_stats = deduplicated.groupBy("sink_table", "arrival_day").agg(
        F.count("*").alias("writes"),
        F.hll_sketch_agg("pk", SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("sink_table").orderBy("arrival_day")
    )
    return daily_stats.withColumns(
        {
            "keys_that_day": F.hll_sketch_estimate("sketch"),
            "keys_to_date": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def dim_cardinality_approx(spark: SparkSession, data: Locations) -> DataFrame:
    """Estimate each sink's daily and cumulative key cardinality, for sizing tables and merges."""
    inputs = Inputs(spark, data)
    return estimate_key_cardinality(
        writes(inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules")))
    )


def find_hot_keys(routed_writes: DataFrame, min_share: float) -> DataFrame:
    """Return the keys that receive more than `min_share` of all writes.

    Deduplication already shuffles every write, and map-side aggregation keeps the second shuffle
    cheap. The counts are therefore exact, and no sketch is needed.
    """
    counts = (
        deduplicate_records(routed_writes, *ROW_KEY_COLUMNS)
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.count("*").alias("est_writes"))
    )
    total = counts.agg(F.sum("est_writes")).scalar()
    return counts.withColumn("total_writes", total).filter(
        F.col("est_writes") > F.col("total_writes") * min_share
    )


def hot_keys_approx(
    spark: SparkSession, data: Locations, min_share: float = 0.0005
) -> DataFrame:
    """Find hot dimension keys that receive a large share of all upserts and would overload the store."""
    inputs = Inputs(spark, data)
    return find_hot_keys(
        writes(inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))),
        min_share,
    )
