"""Helpers for reading documents and joining per-document results back to the source rows.

The join key is `doc_id` plus a hash of the text, so results match the right rows even if ids are null or duplicated.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.sizes import estimate_input_bytes

KEY = ("doc_id", "text_hash")

_MIN_TASK_BYTES = 256 << 10
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 4 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, preventing Catalyst from re-evaluating an expensive `value` on every loop iteration."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use all cores. Larger inputs are returned unchanged."""
    size = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = min(cores, size // _MIN_TASK_BYTES)
    return (
        df.repartition(partitions)
        if partitions > 1 and size < cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE
        else df
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the `KEY` columns, sanitised `text` and any `extra_cols` of each document."""
    return repartition_if_small(docs).select(
        *key_columns(), sanitize_text().alias("text"), *extra_cols
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the join side that grows with the corpus but is much narrower than the other.

    This prevents a broadcast, however well its files compress, and avoids sorting the wide side.
    """
    return df.hint("shuffle_hash")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` to `results`, returning `KEY`, the source row as the struct `document`, and the result columns."""
    keyed = docs.select(*key_columns(), F.struct("*").alias("document"))
    renamed = results.withColumnsRenamed({name: f"found_{name}" for name in KEY})
    join_condition = [F.col(name).eqNullSafe(F.col(f"found_{name}")) for name in KEY]
    return keyed.join(hint_shuffle_join(renamed), join_condition, how).drop(
        *(f"found_{name}" for name in KEY)
    )
