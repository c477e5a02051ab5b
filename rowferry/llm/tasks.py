"""Helpers for running Arrow kernels in Spark's Python workers on size-bounded batch slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import rowferry
from rowferry.files import Location
from rowferry.workspace import new_workspace_dir

# A kernel's memory usage is tens of times the slice size.
SLICE_BYTES = 2 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(rowferry.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    directory, _, filename = f"{new_workspace_dir(spark, 'code')}.zip".rpartition("/")
    Location(spark, directory).publish(filename, archive.getvalue())
    spark.sparkContext.addPyFile(f"{directory}/{filename}")
    _contexts_with_package.add(spark.sparkContext)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Recursively halve `batch` until each slice fits in `max_bytes` or has a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch with `schema`, reinterpreting uint64 hashes as signed longs and null-filling missing fields."""
    signed = {
        name: values.view(np.int64)
        for name, values in columns.items()
        if getattr(values, "dtype", "") == "u8"
    }
    batch = pa.record_batch({**columns, **signed})
    arrays = [
        (
            batch[f.name].cast(f.type)
            if f.name in columns
            else pa.nulls(len(batch), f.type)
        )
        for f in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to each partition's slices in order. The kernel may keep state across slices."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(
            batch_slice
            for batch in batches
            for batch_slice in _split_batch(batch, slice_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to each slice of `df` and return the combined output."""
    return map_partitions(df, lambda slices: map(kernel, slices), schema, slice_bytes)


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Group `df` by `key` and apply `kernel` to each group. The caller must bound the group size."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_kernel(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    kernel(pa.concat_batches(group.to_batches())), arrow_schema
                )
            ]
        )

    return df.groupBy(key).applyInArrow(apply_kernel, schema)


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that returns a struct. `kernel` takes an array of texts and returns one row per text."""
    distribute_package(spark)
    result_type = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        slices = _split_batch(pa.record_batch({"text": texts}), SLICE_BYTES)
        results = [
            _to_record_batch(kernel(batch_slice["text"]), arrow_schema)
            for batch_slice in slices
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()
