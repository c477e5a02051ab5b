"""Store compaction: drop null cells and rewrite the rest into hash buckets."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.joins import lookup
from rowferry.operators.rules import snapshot_rules, usable
from rowferry.sinks.snapshots import publish
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import CELL_KEY_COLUMNS, ROW_KEY_COLUMNS
from rowferry.workspace import new_workspace_dir

# The storage option that sets a rule's bucket count, and the maximum count allowed.
SALT_BUCKETS_PATTERN = r"\A *SALT_BUCKETS = ([1-9][0-9]{0,2}) *\z"
MAX_BUCKETS = 256


def with_bucket(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the sink's configured bucket count (`buckets`, default 1) and the row's hash `bucket`."""
    requested = F.regexp_extract("sink_extend", SALT_BUCKETS_PATTERN, 1).try_cast("int")
    bucket_counts = (
        usable(rules)
        .filter(requested <= MAX_BUCKETS)
        .groupBy("sink_table")
        .agg(F.max(requested).alias("buckets"))
    )
    joined = lookup(cells, bucket_counts, ["sink_table"], ["pk"]).withColumn(
        "buckets", F.coalesce("buckets", F.lit(1))
    )
    return joined.withColumn("bucket", F.pmod(F.hash("pk"), "buckets"))


def _compute_fingerprint(cells: DataFrame) -> Row:
    """Return the cell count and an order-independent checksum."""
    return cells.agg(
        F.count("*"),
        F.sum(F.xxhash64(*CELL_KEY_COLUMNS, "val", "written_at").cast("decimal(38,0)")),
    ).first()


def compact_into_buckets(stored: DataFrame, rules: DataFrame, output: str) -> DataFrame:
    """Write the non-null cells partitioned by sink and bucket, committing only if the count and checksum match."""
    non_null_cells = stored.filter("val IS NOT NULL")

    def validate_output(written: DataFrame) -> None:
        if _compute_fingerprint(written) != _compute_fingerprint(non_null_cells):
            raise RuntimeError(
                f"the compacted copy in {output} differs from its input and was not committed"
            )

    # Range partitioning keeps a small bucket in one file and splits a large one into files with disjoint key ranges.
    bucketed = with_bucket(non_null_cells, rules).repartitionByRange(
        "sink_table", "bucket", "pk", "col"
    )
    return publish(
        bucketed,
        output,
        "sink_table",
        subfolders=["bucket"],
        sort_by=["pk", "col"],
        check=validate_output,
    )


def store_compact_bucketed(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Compact the existing tables into the number of buckets set by their rules, dropping null cells.

    Returns every row that has a non-null cell, with its non-null cell count and its bucket.
    """
    inputs = Inputs(spark, data)
    output = output or new_workspace_dir(spark, "store_compact_bucketed")
    compacted = compact_into_buckets(
        inputs.read("dim_store"), snapshot_rules(inputs.read("route_rules")), output
    )
    cell_counts = compacted.groupBy(*ROW_KEY_COLUMNS, "buckets", "bucket").agg(
        F.count("*").alias("filled_cells")
    )
    return cell_counts.select(*ROW_KEY_COLUMNS, "filled_cells", "buckets", "bucket")
