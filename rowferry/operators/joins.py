"""Lookup joins that handle key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.sizes import collect_bounded, is_small, get_shuffle_partitions
from rowferry.workspace import materialize

# Rows sampled per shuffle partition to estimate key frequencies. A key is hot if it exceeds half a partition's
# share, which limits the number of hot keys to about twice the partition count.
_SAMPLES_PER_PARTITION = 200
# Salted keys are hash-partitioned, so several salts per partition are needed to balance the tasks.
_SALTS_PER_PARTITION = 8


def _materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize `df` to get its actual size, unless known to be small. Large inputs can yield a small result."""
    return df if is_small(df) else materialize(df)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` on all columns of `keys`. A small key set is broadcast to avoid shuffling `df`."""
    distinct_keys = _materialize_for_size_estimate(keys.distinct())
    return df.join(
        F.broadcast(distinct_keys) if is_small(distinct_keys) else distinct_keys,
        keys.columns,
        "left_semi",
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id_columns: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `df`, joining on `keys` and an optional `condition`.

    `lookup_df` must not have more rows than its inputs. If it is small, it is broadcast. Otherwise both
    sides are materialized and shuffled, with hot keys salted by `row_id_columns` to spread them across tasks.
    """
    lookup_df = _materialize_for_size_estimate(lookup_df)
    if is_small(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        df, lookup_df = _salt_hot_keys(materialize(df), lookup_df, keys, row_id_columns)
        keys = [*keys, "_salt"]
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [F.col(key) == F.col(key_aliases[key]) for key in keys]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())


def find_hot_keys(materialized: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key, including null keys, to the number of salts it needs (a power of two)."""
    n_samples = (
        get_shuffle_partitions(materialized.sparkSession) * _SAMPLES_PER_PARTITION
    )
    sample = materialized.select(F.xxhash64(*keys).alias("key")).sample(
        n_samples / max(materialized.count(), n_samples), seed=0
    )
    key_sizes = sample.groupBy("key").agg(
        (F.count("*") / _SAMPLES_PER_PARTITION).alias("partitions")
    )
    hot_keys = collect_bounded(
        key_sizes.filter("partitions > 0.5"), "hot keys", n_samples
    )
    return {
        key: 1 << int(partitions * _SALTS_PER_PARTITION).bit_length()
        for key, partitions in hot_keys
    }


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each hot-key row in `df`, and replicate the matching lookup rows once per salt."""
    hot_keys = find_hot_keys(df, keys)
    n_salts = F.lit(1)
    for n in set(hot_keys.values()):
        n_salts = F.when(
            F.xxhash64(*keys).isin([key for key in hot_keys if hot_keys[key] == n]), n
        ).otherwise(n_salts)
    return (
        df.withColumn("_salt", F.pmod(F.hash(*row_id_columns), n_salts)),
        lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )
