"""Feed health monitoring: hourly volume anomalies and per-shard arrival gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.functions.times import epoch_hour, hour_start, micros_between
from rowferry.operators.envelopes import parse_headers
from rowferry.operators.records import deduplicate_records
from rowferry.sizes import collect_bounded
from rowferry.sources.inputs import Inputs, Locations
from rowferry.workspace import materialize

HOURS_PER_DAY = 24
# Alert threshold in standard deviations, assuming Poisson-distributed counts.
ALERT_DEVIATIONS = 4
# Weight of the global daily seasonality prior, as a pseudo-count of envelopes per table and hour.
SEASONALITY_PRIOR_WEIGHT = 10
# A spike seen once may recur. Its weight decays by this factor for each day without it.
SPIKE_WEIGHT_PER_DAY = 0.5


def compute_hourly_counts(feed: DataFrame) -> DataFrame:
    """Count envelopes per source table, epoch `day` and `hour` of day, both in UTC."""
    envelopes = parse_headers(feed).filter("is_envelope")
    deduplicated = deduplicate_records(
        envelopes, "source_table", epoch_hour(F.col("arrived_at")).alias("hours")
    )
    return deduplicated.groupBy(
        "source_table",
        F.floor(F.col("hours") / HOURS_PER_DAY).alias("day"),
        F.pmod("hours", F.lit(HOURS_PER_DAY)).cast("int").alias("hour"),
    ).agg(F.count("*").alias("envelopes"))


def expected_counts(history: DataFrame, num_days: int) -> DataFrame:
    """Forecast `expected` envelopes per source table and hour of day from `num_days` days of `compute_hourly_counts`.

    Hourly means are noisy for low-volume tables, so they are shrunk towards the table's volume times the
    global seasonality, more strongly for smaller samples (a gamma-Poisson model). If the busiest day exceeds
    the second busiest by more than the alert threshold, as in a resend, the excess decays with each extra day.
    """
    volume_window = Window.partitionBy("source_table", "hour").orderBy(
        F.desc("envelopes")
    )
    next_highest = F.lead("envelopes", default=0).over(volume_window)
    excess = F.col("envelopes") - F.ceil(
        next_highest + ALERT_DEVIATIONS * F.sqrt(next_highest + 1)
    )
    spike = F.when(
        (F.row_number().over(volume_window) == 1) & (excess > 0), excess
    ).otherwise(0)
    adjusted_count = F.col("envelopes") - spike * (
        1 - SPIKE_WEIGHT_PER_DAY ** (num_days - 1)
    )
    observed = (
        history.withColumn("usual", adjusted_count)
        .groupBy("source_table", "hour")
        .agg(F.sum("usual").alias("seen"))
    )

    hourly_totals = dict(
        collect_bounded(observed.groupBy("hour").sum("seen"), "hours", HOURS_PER_DAY)
    )
    seasonality = [
        (hourly_totals.get(hour, 0) + 1) / (sum(hourly_totals.values()) + HOURS_PER_DAY)
        for hour in range(HOURS_PER_DAY)
    ]
    table_stats = observed.groupBy("source_table").agg(
        F.sum("seen").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("hour", "seen"))).alias("seen"),
    )
    return (
        table_stats.select("*", F.posexplode(F.lit(seasonality)).alias("hour", "share"))
        .selectExpr(
            "source_table",
            "hour",
            "total * share AS prior",
            "coalesce(seen[hour], 0) AS seen",
        )
        .selectExpr(
            "source_table",
            "hour",
            f"prior * ({SEASONALITY_PRIOR_WEIGHT} + seen) / ({SEASONALITY_PRIOR_WEIGHT} + prior) / {num_days} AS expected",
        )
    )


def detect_last_day_anomalies(feed: DataFrame) -> DataFrame:
    """Compare the last day's hourly counts with a forecast from earlier days, for each table seen before that day."""
    counts = materialize(compute_hourly_counts(feed))
    first_day, last_day = counts.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    forecast = expected_counts(
        counts.filter(F.col("day") < last_day), max(last_day - first_day, 1)
    )
    actual = F.coalesce("envelopes", F.lit(0))
    expected = F.col("expected")
    return forecast.join(
        counts.filter(F.col("day") == last_day), ["source_table", "hour"], "left"
    ).select(
        "source_table",
        hour_start(F.col("hour").cast("bigint") + last_day * HOURS_PER_DAY).alias(
            "hour_start"
        ),
        actual.alias("actual"),
        expected,
        (F.abs(actual - expected) > ALERT_DEVIATIONS * F.sqrt(expected + 1)).alias(
            "alert"
        ),
    )


def feed_volume_forecast(spark: SparkSession, data: Locations) -> DataFrame:
    """Forecast each source table's hourly volume and flag drops and spikes on the last day.

    The last day is held out: its forecast uses only the earlier days.
    """
    return detect_last_day_anomalies(Inputs(spark, data).read("change_feed"))


def find_arrival_gaps(feed: DataFrame, threshold: timedelta) -> DataFrame:
    """Return each shard's arrival gaps longer than `threshold` within the feed's time range.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is reduced to its first and
    last arrival before the shuffle. The window then processes one row per bucket regardless of shard volume.
    """
    threshold_micros = threshold // timedelta(microseconds=1)
    buckets = feed.groupBy(
        "shard", F.floor(F.unix_micros("arrived_at") / threshold_micros).alias("slot")
    ).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    buckets = materialize(buckets)
    time_range = buckets.selectExpr(
        "unix_micros(min(first))", "unix_micros(max(last))"
    ).first()
    feed_start, feed_end = (
        F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in time_range
    )

    previous_arrival = F.coalesce(
        F.lag("last").over(Window.partitionBy("shard").orderBy("slot")), feed_start
    )
    closed_gaps = buckets.select("shard", previous_arrival, "first", F.lit(False))
    open_gaps = buckets.groupBy("shard").agg(F.max("last"), feed_end, F.lit(True))
    gap_micros = micros_between(F.col("silent_from"), F.col("silent_until"))
    gaps = (
        closed_gaps.union(open_gaps)
        .toDF("shard", "silent_from", "silent_until", "ongoing")
        .filter(gap_micros > threshold_micros)
    )
    return gaps.withColumn("seconds", F.floor(gap_micros / 1_000_000))


def feed_silences(
    spark: SparkSession, data: Locations, minutes: float = 30
) -> DataFrame:
    """Find outages where a shard received no records for more than `minutes`, without reading message bodies.

    If a shard started late, its gap begins at the feed's first arrival. If a shard has not recovered,
    its gap ends at the feed's last arrival and is marked as `ongoing`.
    """
    return find_arrival_gaps(
        Inputs(spark, data).read("change_feed"), timedelta(minutes=minutes)
    )
