"""Storage and lifecycle management for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rowferry.files import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_scratch_dirs: ContextVar[list[str]] = ContextVar("scoped_folders")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowferry-"))
    return sc.getCheckpointDir()


def new_workspace_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/rowferry/{prefix}-{uuid.uuid4().hex}"
    )


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new scratch path that is deleted when the enclosing `scratch_scope`, if any, exits."""
    scratch_dir = new_workspace_dir(spark, "scratch")
    _scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), lasting: bool = False
) -> DataFrame:
    """Write `rows` to shared storage and read them back. The result has no lineage and survives executor loss.

    The files are deleted when an enclosing `scratch_scope` exits, unless `lasting` is set.
    """
    output_dir = (
        new_workspace_dir(rows.sparkSession, "scratch")
        if lasting
        else new_scratch_dir(rows.sparkSession)
    )
    rows.write.partitionBy(*partition_by).parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialize` output on exit, so it doesn't accumulate in a long-running stream."""
    scoped_dirs: list[str] = []
    token = _scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            file_system, path = hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
