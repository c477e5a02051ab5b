"""Sink that upserts into an external SQL store from the executors over Python DB-API connections."""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.statements import validate_namespace
from rowferry.operators.catalog import TableDefinition, collect_definitions
from rowferry.sinks.names import column_identifiers, tables_by_identifier
from rowferry.sources.schemas import ROW_KEY_COLUMNS


@dataclass(frozen=True)
class Dialect:
    """A store's upsert syntax, and whether it supports the storage options in a rule's `sink_extend`.

    Identifiers are always quoted. Set `upper_case` for stores that uppercase unquoted identifiers, so that
    tables created without quotes still resolve.
    """

    upsert: str
    takes_storage_options: bool = False
    upper_case: bool = False
    parameter_mark: str = "?"

    def quoted(self, name: str) -> str:
        return (
            '"' + (name.upper() if self.upper_case else name).replace('"', '""') + '"'
        )

    def quoted_columns(self, table: TableDefinition) -> dict[str, str]:
        return {
            name: self.quoted(identifier)
            for name, identifier in column_identifiers(table.columns).items()
        }


DIALECTS = {
    "upsert": Dialect(
        "upsert into {table}({columns}) values({marks})",
        takes_storage_options=True,
        upper_case=True,
    ),
    "on-conflict": Dialect(
        "insert into {table}({columns}) values({marks}) on conflict({key}) do update set {assignments}"
    ),
}


@dataclass(frozen=True)
class SqlStore:
    """Tables with varchar columns in `namespace` of the database opened by `connect`.

    Values are bound as parameters, never interpolated into SQL. At most `connections` tasks write concurrently,
    each in batches over a single connection. An error fails the task; retries are safe as upserts are idempotent.
    """

    connect: Callable
    namespace: str
    dialect: Dialect = DIALECTS["upsert"]
    connections: int = 20

    def __post_init__(self):
        validate_namespace(self.namespace)

    def _tables(self, catalog: DataFrame) -> dict[str, TableDefinition]:
        tables = tables_by_identifier(collect_definitions(catalog))
        return {
            f"{self.namespace}.{self.dialect.quoted(identifier)}": table
            for identifier, table in tables.items()
        }

    def create_missing(self, catalog: DataFrame) -> None:
        """Create the tables defined in `catalog`, leaving existing tables unchanged."""
        with closing(self.connect()) as connection:
            for target, table in self._tables(catalog).items():
                columns = ",".join(
                    (
                        f"{column} varchar primary key"
                        if name == table.key_column
                        else f"{column} varchar"
                    )
                    for name, column in self.dialect.quoted_columns(table).items()
                )
                options = (
                    table.storage_options if self.dialect.takes_storage_options else ""
                )
                connection.cursor().execute(
                    f"create table if not exists {target}({columns}){options}"
                )
            connection.commit()

    def _batch_writer(
        self, catalog: DataFrame
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Build the partition writer. It captures only plain values, so executors don't need this package."""
        connect = self.connect
        template = self.dialect.upsert
        placeholder = self.dialect.parameter_mark
        tables = {
            table.name: (target, table.key_column, self.dialect.quoted_columns(table))
            for target, table in self._tables(catalog).items()
        }

        def build_upsert_statement(sink: str, column_names: list[str]) -> str:
            target, key_column, quoted = tables[sink]
            return template.format(
                table=target,
                key=quoted[key_column],
                columns=",".join(quoted[name] for name in column_names),
                marks=",".join(placeholder for _ in column_names),
                assignments=",".join(
                    f"{quoted[name]}=excluded.{quoted[name]}" for name in column_names
                ),
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for batch in batches:
                    for (sink, column_names), rows in groupby(
                        batch.to_pylist(), itemgetter("sink_table", "names")
                    ):
                        connection.cursor().executemany(
                            build_upsert_statement(sink, column_names),
                            [row["parameters"] for row in rows],
                        )
                    connection.commit()
                    yield pa.record_batch({"rows": [batch.num_rows]})

        return write_partition

    def upsert(self, cells: DataFrame, catalog: DataFrame) -> int:
        """Upsert `cells` (at most one per row and column) and return the number of rows written.

        Each partition is sorted by sink and column names so that rows with the same columns can share a statement.
        """
        rows = (
            cells.select(*ROW_KEY_COLUMNS, "col", "val")
            .repartition(self.connections, *ROW_KEY_COLUMNS)
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_list(F.struct("col", "val"))).alias("cells"))
            .selectExpr("sink_table", "cells.col AS names", "cells.val AS parameters")
            .sortWithinPartitions("sink_table", "names")
        )
        return (
            rows.mapInArrow(self._batch_writer(catalog), "rows BIGINT")
            .selectExpr("sum(rows)")
            .first()[0]
            or 0
        )
