"""Size checks that guard every broadcast and collect."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession

SMALL_INPUT_SETTING = "spark.rowferry.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 10 << 20
MAX_COLLECTED_ROWS = 100_000
# Spark reports at least this many bytes for a source of unknown size, such as a Kafka topic.
UNKNOWN_BYTES = 1 << 60


def _sources(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of all sources of `df`. Unknown sizes count as at least `UNKNOWN_BYTES`."""
    return sum(int(source.stats().sizeInBytes()) for source in _sources(df))


def scans_all_columns(df: DataFrame) -> bool:
    """Return whether `df` reads from a source without column pruning, such as a micro-batch."""
    return any(source.nodeName() == "LogicalRDD" for source in _sources(df))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input of `df` is small enough to fit in a single task."""
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(df) <= int(threshold)


def collect_bounded(
    df: DataFrame, description: str, bound: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, such as config data. Raise rather than truncate if it exceeds `bound` rows."""
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} {description}")
    return rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
