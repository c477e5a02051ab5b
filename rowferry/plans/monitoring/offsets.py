"""Log offset monitoring: gaps, duplicates and consumer lag. Record bodies are never read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.operators.joins import lookup
from rowferry.operators.records import deduplicate_records
from rowferry.operators.sequences import with_previous_non_null
from rowferry.sizes import collect_bounded
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import COMMIT_ORDER, POSITION_COLUMNS
from rowferry.workspace import materialize

BLOCK_BITS = 16


def _merge_adjacent_ranges(ranges: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge adjacent offset ranges within each partition, and set `next_offset` where another range follows."""
    window = Window.partitionBy(*partition_columns).orderBy("first_offset")
    follows_gap = F.lag("last_offset").over(window) + 1 < F.col("first_offset")
    numbered = ranges.withColumn("follows_gap", follows_gap).withColumn(
        "run", F.count_if("follows_gap").over(window)
    )
    merged = numbered.groupBy(*partition_columns, "run").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("repeats").alias("repeats"),
        F.max_by("next_offset", "last_offset").alias("next_offset"),
    )
    return merged.withColumn(
        "next_offset", F.coalesce("next_offset", F.lead("first_offset").over(window))
    )


def find_offset_ranges(feed: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return each shard's maximal contiguous offset ranges, with the duplicate count and following gap size of each.

    Ranges are first computed per block of offsets to spread a large shard across tasks. Only a block's first
    and last ranges can extend into another block, so only those are then compared at the shard level.
    """
    offsets = feed.groupBy(*POSITION_COLUMNS).agg((F.count("*") - 1).alias("repeats"))
    single_offset_ranges = offsets.selectExpr(
        "shard",
        f"shiftright(log_offset, {block_bits}) AS block",
        "log_offset AS first_offset",
        "log_offset AS last_offset",
        "repeats",
        "bigint(NULL) AS next_offset",
    )
    block_ranges = _merge_adjacent_ranges(single_offset_ranges, "shard", "block")
    regrouped_ranges = block_ranges.withColumn(
        "block", F.expr("if(run = 0 OR next_offset IS NULL, NULL, block)")
    )
    ranges = _merge_adjacent_ranges(regrouped_ranges, "shard", "block")
    return ranges.selectExpr(
        "shard",
        "first_offset",
        "last_offset",
        "repeats",
        "next_offset - last_offset - 1 AS missing_after",
    )


def feed_offset_audit(spark: SparkSession, data: Locations) -> DataFrame:
    """Check the landed feed for offset gaps and duplicates before relying on a replay.

    Returns each shard's contiguous offset ranges. A shard with no gaps has a single range.
    """
    return find_offset_ranges(Inputs(spark, data).read("change_feed"))


def _get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest `next_offset` and the rewind count for each consumer group and shard with a commit."""
    key_columns = ("group_name", "shard")
    with_previous = with_previous_non_null(
        commits, key_columns, COMMIT_ORDER, {"next_offset": "previous_offset"}
    )
    return with_previous.groupBy(*key_columns).agg(
        F.max_by("next_offset", F.struct(*COMMIT_ORDER)).alias("next_offset"),
        F.expr("count_if(next_offset < previous_offset) AS rewinds"),
    )


def compute_consumer_lag(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the unconsumed records for each consumer group and feed shard.

    Committed offsets split each shard into segments. Each record is counted once, in its segment, regardless
    of the number of groups. A group's lag is the sum of the segment counts from its committed offset onward.
    """
    committed_offsets = materialize(_get_committed_offsets(commits))
    boundaries = committed_offsets.groupBy("shard").agg(
        F.collect_set("next_offset").alias("marks")
    )
    segments = (
        lookup(
            deduplicate_records(feed, "arrived_at"),
            boundaries,
            ["shard"],
            POSITION_COLUMNS,
        )
        .groupBy(
            "shard",
            F.expr(
                "array_max(filter(marks, mark -> mark <= log_offset)) AS next_offset"
            ),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("oldest"),
            F.max("log_offset").alias("highest"),
        )
    )
    shards = [
        row.shard for row in collect_bounded(feed.select("shard").distinct(), "shards")
    ]
    consumer_offsets = (
        committed_offsets.select("group_name")
        .distinct()
        .withColumn("shard", F.explode(F.lit(shards).cast("array<bigint>")))
        .join(committed_offsets, ["group_name", "shard"], "left")
    )
    shard_window = Window.partitionBy("shard")
    backlog_window = shard_window.orderBy(
        F.desc_nulls_last("next_offset")
    ).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lags = consumer_offsets.unionByName(segments, allowMissingColumns=True).select(
        "group_name",
        "shard",
        "next_offset",
        F.max("highest").over(shard_window).alias("last_offset"),
        F.coalesce(F.sum("records").over(backlog_window), F.lit(0)).alias("pending"),
        F.min("oldest").over(backlog_window).alias("oldest_pending_at"),
        F.coalesce("rewinds", F.lit(0)).alias("rewinds"),
    )
    return lags.filter("group_name IS NOT NULL")


def consumer_lag(spark: SparkSession, data: Locations) -> DataFrame:
    """Report how far each consumer group lags behind the feed.

    For each group and shard, returns the `pending` record count (not inflated by offset gaps), the
    arrival time of the oldest pending record, and the number of offset rewinds.
    """
    inputs = Inputs(spark, data)
    return compute_consumer_lag(
        inputs.read("change_feed"), inputs.read("offset_commits")
    )
