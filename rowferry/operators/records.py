"""Payload-agnostic log record operations. A log position identifies a record; each row is one delivery of it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import decode_utf8
from rowferry.functions.times import epoch_hour
from rowferry.sizes import (
    UNKNOWN_BYTES,
    collect_bounded,
    estimate_input_bytes,
    scans_all_columns,
)
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS

# The minimum split size of a scan, and the smaller task size at which parallel parsing is still worthwhile.
_SCAN_TASK_BYTES = 4 << 20
_PARSE_TASK_BYTES = 256 << 10

# The delivery count at which a record causes a straggler task, the fraction of rows sampled to detect such
# hot records, and the maximum number to deduplicate early. Any beyond that limit just take longer to process.
_HOT_RECORD_THRESHOLD = 20_000
_SAMPLE_FRACTION = 0.001
_MAX_MERGED_RECORDS = 1000

# Earliest and latest arrival times, in microseconds since the Unix epoch.
Span = tuple[int, int]
_SPAN_EXPRS = ("unix_micros(min(arrived_at))", "unix_micros(max(arrived_at))")


def select_bodies(feed: DataFrame) -> DataFrame:
    """Select the arrival columns and `body` of rows with a non-null body.

    There is no pushdown from within a micro-batch, so streaming jobs apply this to their source first.
    """
    return feed.filter("body IS NOT NULL").select(*ARRIVAL_ORDER, "body")


def decode_raw_records(raw_records: DataFrame) -> DataFrame:
    """Decode each broker record's `raw_body` into a string `body`, dropping records where it is null."""
    return raw_records.filter("raw_body IS NOT NULL").withColumn(
        "body", decode_utf8(F.col("raw_body"))
    )


def _deduplicate_hot_records(rows: DataFrame) -> DataFrame:
    """Detect hot records from a small sample of positions and merge each into one row, summing `deliveries`."""
    counts = (
        rows.select(*POSITION_COLUMNS)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*POSITION_COLUMNS)
        .count()
    )
    hot_records = counts.filter(
        f"count >= {_HOT_RECORD_THRESHOLD * _SAMPLE_FRACTION}"
    ).orderBy("count", ascending=False)
    hot_offsets = [row.log_offset for row in hot_records.take(_MAX_MERGED_RECORDS)]
    if not hot_offsets:
        return rows
    is_hot = F.col("log_offset").isin(hot_offsets)
    record_columns = rows.drop("deliveries").columns
    merged = (
        rows.filter(is_hot)
        .groupBy(*record_columns)
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    return rows.filter(~is_hot).unionByName(merged)


def rebalance_records(records: DataFrame) -> DataFrame:
    """Rebalance raw `records` for costly work such as parsing. Adds `deliveries`, the input row count per output row.

    Scans split files by size, which works poorly in two cases. Duplicates of a heavily redelivered
    record compress very well and skew a single task, so they are merged first; other redeliveries
    are left as is. Small inputs leave cores idle, so they are repartitioned. In a micro-batch,
    sampling for hot records would read the input twice, so all redeliveries are merged instead.

    Input with `deliveries` is already rebalanced. Filter on bodies after this call, or sampling has to read them.
    """
    if "deliveries" in records.columns:
        return records
    rows = records.selectExpr("*", "1L AS deliveries")
    if records.isStreaming:
        return rows
    input_bytes = estimate_input_bytes(records)
    cores = records.sparkSession.sparkContext.defaultParallelism
    if not 2 * _PARSE_TASK_BYTES <= input_bytes < UNKNOWN_BYTES:
        return rows
    position = POSITION_COLUMNS if set(POSITION_COLUMNS) <= set(records.columns) else ()
    if position and scans_all_columns(records):
        agg_exprs = [
            f"first({name}) AS {name}"
            for name in records.columns
            if name not in position
        ]
        return records.groupBy(*reversed(position)).agg(
            *map(F.expr, agg_exprs), F.count("*").alias("deliveries")
        )
    if position:
        rows = _deduplicate_hot_records(rows)
    if input_bytes < cores * _SCAN_TASK_BYTES:
        # Partition by position so later deduplication does not need a second shuffle.
        return rows.repartition(min(cores, input_bytes // _PARSE_TASK_BYTES), *position)
    return rows


def deduplicate_records(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the position and `columns` of each record, with redeliveries removed.

    Projecting first keeps bodies out of the shuffle, and each task deduplicates locally before shuffling.
    """
    return rows.select(*POSITION_COLUMNS, *columns).distinct()


def drop_redeliveries(
    rows: DataFrame, position: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Like `deduplicate_records`, but keep whole rows, which may be wide or contain map columns."""
    # Put the offset first because it resolves nearly every sort comparison on its own.
    return rows.dropDuplicates(list(reversed(position)))


def get_arrival_span(records: DataFrame) -> Span | None:
    """Return the earliest and latest `arrived_at`, or None if there are no records."""
    first, last = records.selectExpr(*_SPAN_EXPRS).first()
    return None if first is None else (first, last)


def get_hourly_spans(records: DataFrame) -> dict[int, Span]:
    """Return the earliest and latest `arrived_at` for each `epoch_hour` that has records."""
    spans = records.groupBy(epoch_hour(F.col("arrived_at"))).agg(
        *map(F.expr, _SPAN_EXPRS)
    )
    return {
        hour: (first, last)
        for hour, first, last in collect_bounded(spans, "hours in one batch")
    }
