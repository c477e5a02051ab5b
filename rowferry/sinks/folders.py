"""Partition output into path-safe ``part=`` directories, one per sink, topic or reason."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import matches
from rowferry.sizes import is_small

# Values matching this pattern are safe in directory names; others are replaced by their MD5 hash.
_SAFE_NAME = r"[A-Za-z0-9][A-Za-z0-9_.-]{0,127}"


def partition_dir_name(value: str) -> str:
    return (
        value
        if re.fullmatch(_SAFE_NAME, value)
        else hashlib.md5(value.encode()).hexdigest()
    )


def with_partition_column(df: DataFrame, column: str) -> DataFrame:
    """Add a `part` column containing the `partition_dir_name` of the value in `column`."""
    value = F.col(column)
    return df.withColumn(
        "part", F.when(matches(value, _SAFE_NAME), value).otherwise(F.md5(value))
    )


def partition_filter(column: str, value: str) -> Column:
    """Return a predicate that matches `value` in `column` and enables partition pruning."""
    return (F.col("part") == partition_dir_name(value)) & (F.col(column) == value)


def repartition_if_small(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Repartition a small output so each partition directory gets one file instead of a small file per task.

    Large outputs are not shuffled, so writing the largest partition stays parallel across tasks.
    """
    return (
        df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_columns
        )
        if is_small(df)
        else df
    )
