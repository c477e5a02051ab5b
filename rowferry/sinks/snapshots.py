"""Snapshots that are fully replaced on each run. Readers see the previous snapshot until the new one is committed."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowferry.operators.cells import filled, to_row_images
from rowferry.sinks.commits import Commit, CommitLog, new_load_id
from rowferry.sinks.folders import (
    partition_dir_name,
    repartition_if_small,
    partition_filter,
    with_partition_column,
)
from rowferry.sinks.names import ROW_KEY, column_identifiers, sql_name, sql_literal
from rowferry.sources.schemas import ROW_KEY_COLUMNS
from rowferry.workspace import materialize, run_concurrently, scratch_scope


def publish(
    rows: DataFrame,
    path: str,
    folder_by: str | None = None,
    subfolders: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write `rows` as a new snapshot of the table at `path` and return the written data.

    Output is partitioned into one ``part=`` directory per `folder_by` value, then by the `subfolders` columns.
    With `sort_by`, `rows` is sorted within partitions and not repartitioned. `check` validates the written
    data and can raise to abort the commit.
    """
    log = CommitLog(rows.sparkSession, path)
    load_id = new_load_id()
    output_df, partition_columns = (
        (with_partition_column(rows, folder_by), ["part", *subfolders])
        if folder_by
        else (rows, subfolders)
    )
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_columns, *sort_by)
    elif partition_columns:
        output_df = repartition_if_small(output_df, partition_columns)
    output_df.write.partitionBy(*partition_columns).parquet(f"{path}/load={load_id}")
    snapshot = _read_load(rows.sparkSession, path, load_id, rows.schema)
    if check:
        check(snapshot)
    log.publish_after(log.head(), [load_id], notes={"schema": rows.schema.jsonValue()})
    return snapshot


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot that `publish` committed to `path`."""
    commit = CommitLog(spark, path).current()
    return _read_load(
        spark, path, commit.added[0], StructType.fromJson(commit.notes["schema"])
    )


def _read_load(
    spark: SparkSession, path: str, load_id: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(f"{path}/load={load_id}").select(schema.names)
    )


class SinkTables:
    """One plain Parquet table per sink, all replaced in a single commit.

    Each table has one row per key, with the key in `ROW_KEY` and each sink column stored as a string.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.log = CommitLog(spark, path)

    def _folder(self, load_id: str, sink: str) -> str:
        return f"{self.path}/load={load_id}/{partition_dir_name(sink)}"

    def replace(self, cells: DataFrame, columns: Mapping[str, Sequence[str]]) -> None:
        """Write a table for each sink in `columns` from `cells`, which has one row per cell."""
        self.replace_rows(to_row_images(cells), columns)

    def replace_rows(
        self, row_images: DataFrame, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Like `replace`, but takes one row per key with its values in the map column `image`.

        A Spark write has a single schema, so the rows are first staged, partitioned by sink.
        Each table is then written by reading only its own partition.
        """
        load_id = new_load_id()

        def write_table(staged: DataFrame, sink: str) -> None:
            identifiers = column_identifiers(columns[sink])
            select_exprs = (
                f"image[{sql_literal(name)}] AS {sql_name(identifier)}"
                for name, identifier in identifiers.items()
            )
            rows = staged.filter(partition_filter("sink_table", sink)).selectExpr(
                f"pk AS {ROW_KEY}", *select_exprs
            )
            rows.write.parquet(self._folder(load_id, sink))

        with scratch_scope(self.spark):
            staged = materialize(
                repartition_if_small(
                    with_partition_column(row_images, "sink_table"), ["part"]
                ),
                partition_by=["part"],
            )
            run_concurrently(
                self.spark, [partial(write_table, staged, sink) for sink in columns]
            )
        self.log.publish_after(
            self.log.head(), [load_id], notes={"columns": dict(columns)}
        )

    def _read(self, commit: Commit, sink: str) -> DataFrame:
        identifiers = column_identifiers(commit.notes["columns"][sink]).values()
        schema = ", ".join(
            f"{sql_name(identifier)} STRING" for identifier in (ROW_KEY, *identifiers)
        )
        return self.spark.read.schema(schema).parquet(
            self._folder(commit.added[0], sink)
        )

    def folders(self) -> dict[str, str]:
        """Return the path of each sink's current table, for tools that read Parquet directly."""
        commit = self.log.current()
        return {
            sink: self._folder(commit.added[0], sink)
            for sink in sorted(commit.notes["columns"])
        }

    def table(self, sink: str) -> DataFrame:
        """Read the latest snapshot of a sink's table."""
        return self._read(self.log.current(), sink)

    def cells(self) -> DataFrame:
        """Unpivot all tables into one DataFrame of non-null cells: `sink_table`, `pk`, `col` and `val`."""
        commit = self.log.current()

        def read_row_images(sink: str) -> DataFrame:
            identifiers = column_identifiers(commit.notes["columns"][sink])
            map_args = ", ".join(
                f"{sql_literal(name)}, {sql_name(identifier)}"
                for name, identifier in identifiers.items()
            )
            return self._read(commit, sink).selectExpr(
                sql_literal(sink), ROW_KEY, f"map({map_args})"
            )

        tables = run_concurrently(
            self.spark,
            [partial(read_row_images, sink) for sink in commit.notes["columns"]],
        )
        empty_df = self.spark.range(0).selectExpr(
            "'' AS sink_table", "'' AS pk", "map('', '') AS image"
        )
        return filled(
            reduce(DataFrame.union, tables, empty_df).selectExpr(
                *ROW_KEY_COLUMNS, "explode(image) AS (col, val)"
            )
        )
