"""Maintenance jobs for a `DimensionStore`. `store` is the `output` directory of the job that writes to it."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.sinks.store import DimensionStore


def store_table(
    spark: SparkSession, store: str, sink: str, version: int | None = None
) -> DataFrame:
    """Read one dimension table with string columns, at the current version or as of `version`."""
    return DimensionStore(spark, store).table(sink, version)


def store_versions(spark: SparkSession, store: str, last: int = 100) -> DataFrame:
    """List the `last` versions of a store, newest first, with the micro-batch or day that produced each."""
    versions = [
        (
            commit.version,
            commit.parent,
            commit.committed_at,
            commit.token,
            commit.notes.get("day"),
        )
        for commit in DimensionStore(spark, store).versions.log.latest(last)
    ]
    return spark.createDataFrame(
        versions,
        "version INT, parent INT, committed_at STRING, batch STRING, day STRING",
    )


def store_restore(spark: SparkSession, store: str, version: int) -> DataFrame:
    """Restore a store to an earlier version without copying data, and list its versions.

    The job that writes to the store must not be running. Streaming checkpoints are not rolled back.
    """
    DimensionStore(spark, store).versions.restore(version)
    return store_versions(spark, store)


def store_export(
    spark: SparkSession, store: str, output: str, version: int | None = None
) -> DataFrame:
    """Export all tables in a store as plain Parquet for external tools, and list their directories."""
    folders = DimensionStore(spark, store).export(output, version).folders()
    return spark.createDataFrame(
        list(folders.items()), "sink_table STRING, folder STRING"
    )


def store_unused_folders(
    spark: SparkSession, store: str, keep_versions: int = 100
) -> DataFrame:
    """List the store directories not referenced by the last `keep_versions` versions. Nothing is deleted.

    The job that writes to the store must not be running, or its uncommitted directory would be listed too.
    """
    folders = DimensionStore(spark, store).versions.unused_folders(keep_versions)
    return spark.createDataFrame([(folder,) for folder in folders], "folder STRING")
