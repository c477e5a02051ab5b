"""Sink tables registered in the Spark session catalog for SQL access."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.statements import validate_namespace
from rowferry.operators.catalog import TableDefinition, collect_definitions
from rowferry.sinks.names import (
    column_identifiers,
    sql_name,
    sql_literal,
    tables_by_identifier,
)
from rowferry.sizes import collect_bounded
from rowferry.sources.schemas import ROW_KEY_COLUMNS
from rowferry.workspace import materialize


def cells_to_change_rows(cells: DataFrame) -> DataFrame:
    """Group cells by row key into the map column `sent`, including null values."""
    return cells.groupBy(*ROW_KEY_COLUMNS).agg(
        F.expr("map_from_entries(collect_list((col, val))) AS sent")
    )


def build_merge_assignments(table: TableDefinition) -> dict[str, str]:
    """Build a SQL expression per column that uses its `change.sent` entry if present, else its `stored` value."""
    return {
        sql_name(identifier): f"if(map_contains_key(change.sent, {sql_literal(name)}), "
        f"change.sent[{sql_literal(name)}], stored.{sql_name(identifier)})"
        for name, identifier in column_identifiers(table.columns).items()
    }


def build_merge_statement(table: TableDefinition, target: str, source_view: str) -> str:
    """Build a ``MERGE INTO`` for `target` from `source_view`, which has `sink_table`, `pk` and the map `sent`."""
    assignments = build_merge_assignments(table)
    return f"""
        MERGE INTO {target} AS stored
        USING (SELECT pk, sent FROM {source_view} WHERE sink_table = {sql_literal(table.name)}) AS change
        ON stored.{sql_name(column_identifiers(table.columns)[table.key_column])} = change.pk
        WHEN MATCHED THEN UPDATE SET {", ".join(f"{column} = {value}" for column, value in assignments.items())}
        WHEN NOT MATCHED THEN INSERT ({", ".join(assignments)})
            VALUES ({", ".join(f"change.sent[{sql_literal(name)}]" for name in table.columns)})
    """


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace of tables with string columns. `location` applies only when the namespace is created.

    `upsert` requires a `table_format` that supports row-level operations, such as Delta Lake or Iceberg.
    Otherwise, use `ParquetNamespace`.
    """

    name: str
    location: str
    table_format: str = "parquet"

    def __post_init__(self):
        validate_namespace(self.name)

    def _tables(self, catalog: DataFrame) -> dict[str, TableDefinition]:
        tables = tables_by_identifier(collect_definitions(catalog))
        return {
            f"{sql_name(self.name)}.{sql_name(identifier)}": table
            for identifier, table in tables.items()
        }

    def _labels(self, table: TableDefinition) -> list[str]:
        return [
            sql_name(identifier)
            for identifier in column_identifiers(table.columns).values()
        ]

    def _layout(self) -> str:
        return ""

    def _properties(self, table: TableDefinition) -> dict[str, str]:
        return {"key_column": table.key_column, "sink_extend": table.storage_options}

    def create_missing(self, catalog: DataFrame) -> None:
        """Create an empty table for each sink in `catalog` that doesn't have one.

        Spark tables don't support primary keys or an external store's options, so these are stored as the table
        properties ``key_column`` and ``sink_extend``.
        """
        spark = catalog.sparkSession
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {sql_name(self.name)} LOCATION {sql_literal(self.location)}"
        )
        for target, table in self._tables(catalog).items():
            columns = ", ".join(f"{column} STRING" for column in self._labels(table))
            properties = ", ".join(
                f"{name} = {sql_literal(value)}"
                for name, value in self._properties(table).items()
            )
            spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {target} ({columns}) USING {self.table_format} {self._layout()}
                TBLPROPERTIES ({properties})
            """)

    def add_missing_columns(self, catalog: DataFrame) -> None:
        """Add the columns that are defined in `catalog` but missing from the existing tables."""
        spark = catalog.sparkSession
        for target, table in self._tables(catalog).items():
            existing = set(map(sql_name, spark.table(target).columns))
            if missing := [
                f"{column} STRING"
                for column in self._labels(table)
                if column not in existing
            ]:
                spark.sql(f"ALTER TABLE {target} ADD COLUMNS ({', '.join(missing)})")

    def upsert(self, cells: DataFrame, catalog: DataFrame) -> None:
        """Merge `cells` (at most one per row and column) into their tables, leaving other columns unchanged."""
        spark = cells.sparkSession
        view = f"changes_{uuid.uuid4().hex}"
        changes = materialize(cells_to_change_rows(cells))
        affected_sinks = {
            row.sink_table
            for row in collect_bounded(changes.select("sink_table").distinct(), "sinks")
        }
        changes.createTempView(view)
        try:
            for target, table in self._tables(catalog).items():
                if table.name in affected_sinks:
                    spark.sql(build_merge_statement(table, target, view))
        finally:
            spark.catalog.dropTempView(view)
