"""Materialize corpus-sized intermediate results as compressed Parquet, and delete them when no longer needed."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from rowferry.workspace import new_scratch_dir, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory, and let Spark clean up its shuffle files immediately."""
    return _write_and_reload(df, new_scratch_dir(df.sparkSession))


def storing_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and then delete its intermediate results."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        output_dir = new_scratch_dir(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return _write_and_reload(step(df, *args, **kwargs), output_dir)

    return wrapper
