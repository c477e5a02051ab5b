"""Running counts over the change feed. Each job journals the records it has counted to avoid double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.times import epoch_hour, event_time, hour_start, micros_between
from rowferry.operators.envelopes import parse_headers
from rowferry.operators.records import rebalance_records, select_bodies
from rowferry.sinks.tables import MergeTable, RecordTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, RECORD_SCHEMA
from rowferry.streaming.runner import StreamOptions, run_stream

# Maps each hourly count column to the SQL predicate for the envelopes it counts.
_HOURLY_COUNTS = {
    "envelopes": "true",
    "inserts": "change_type <=> 'insert'",
    "updates": "change_type <=> 'update'",
    "deletes": "change_type <=> 'delete'",
    "late": "is_late",
}


def _sum_per_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("source_table", "hour_start").agg(
        *(F.sum(name).alias(name) for name in _HOURLY_COUNTS)
    )


class HourlyCounts:
    """Counts envelopes per source table and event-time hour. Uses no watermark, so late data is never dropped."""

    def __init__(self, spark: SparkSession, output: str, late_after_seconds: float):
        window_schema = "source_table STRING, hour_start TIMESTAMP"
        counts_schema = ", ".join(f"{name} BIGINT" for name in _HOURLY_COUNTS)
        self._journal = RecordTable(
            spark,
            f"{output}/journal",
            f"{RECORD_SCHEMA}, {window_schema}, change_type STRING, is_late BOOLEAN",
        )
        self.counts = MergeTable(
            spark,
            f"{output}/counts",
            f"{window_schema}, {counts_schema}",
            _sum_per_hour,
        )
        self.late_after_seconds = late_after_seconds

    def apply(self, records: DataFrame, token: str) -> None:
        event_ts = F.col("happened")
        with_event_time = parse_headers(records).withColumn(
            "happened", event_time(F.col("ts"))
        )
        envelopes = with_event_time.filter(
            "is_envelope AND happened IS NOT NULL"
        ).withColumns(
            {
                "hour_start": hour_start(epoch_hour(event_ts)),
                "is_late": micros_between(event_ts, F.col("arrived_at"))
                > int(self.late_after_seconds * 1e6),
            }
        )
        new_records = self._journal.added_by(self._journal.append(envelopes, token))
        count_exprs = (
            f"bigint({predicate}) AS {name}"
            for name, predicate in _HOURLY_COUNTS.items()
        )
        self.counts.merge(
            new_records.selectExpr("source_table", "hour_start", *count_exprs), token
        )


def feed_window_counts_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    late_after_seconds: float = 60,
) -> DataFrame:
    """Maintain counts of changes and late arrivals per source table and event-time hour.

    Late envelopes are counted in their event-time hour. Envelopes without an event time are excluded.
    """
    output = options.output_folder(spark, output, "feed_window_counts_stream")
    hourly = HourlyCounts(spark, output, late_after_seconds)
    run_stream(
        select_bodies(Inputs(spark, data).stream("change_feed")),
        hourly.apply,
        options.under(output),
    )
    return hourly.counts.read()


def _deduplicate_bodies(copies: DataFrame) -> DataFrame:
    merged = copies.groupBy("digest").agg(
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.first("body", ignorenulls=True).alias("body"),
        F.sum("records").alias("records"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.select("*", "first.*")


class BodyDeduplication:
    """Stores each distinct body once, with its first arrival and its record and delivery counts.

    Bodies are keyed by SHA-256 digest, so reading the counts never scans the body text.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._journal = RecordTable(
            spark, f"{output}/journal", f"{RECORD_SCHEMA}, digest BINARY"
        )
        schema = f"{RECORD_SCHEMA}, digest BINARY, body STRING, records BIGINT, deliveries BIGINT"
        self.distinct_bodies = MergeTable(
            spark, f"{output}/bodies", schema, _deduplicate_bodies
        )

    def apply(self, records: DataFrame, token: str) -> None:
        hashed = rebalance_records(records).withColumn(
            "digest", F.unhex(F.sha2("body", 256))
        )
        new_records = self._journal.added_by(self._journal.append(hashed, token))
        record_counts = new_records.selectExpr(
            *ARRIVAL_ORDER,
            "digest",
            "NULL AS body",
            "1L AS records",
            "0L AS deliveries",
        )
        delivery_counts = hashed.selectExpr(
            *ARRIVAL_ORDER, "digest", "body", "0L AS records", "deliveries"
        )
        self.distinct_bodies.merge(delivery_counts.unionByName(record_counts), token)


def feed_dedup_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Remove duplicates caused by producer retries and redelivery, no matter how far apart they arrive.

    Returns the first record of each distinct body, with its record and delivery counts.
    """
    output = options.output_folder(spark, output, "feed_dedup_stream")
    deduplication = BodyDeduplication(spark, output)
    run_stream(
        select_bodies(Inputs(spark, data).stream("change_feed")),
        deduplication.apply,
        options.under(output),
    )
    return deduplication.distinct_bodies.read().select(
        *POSITION_COLUMNS, "arrived_at", "records", "deliveries"
    )
