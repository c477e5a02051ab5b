"""SQL statement builders for an external database with varchar-only tables and UPSERT support."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowferry.functions.text import IDENTIFIER

DEFAULT_NAMESPACE = "dim_realtime"


def validate_namespace(namespace: str) -> str:
    """Return `namespace`, or raise ValueError if it is not a valid unquoted SQL identifier."""
    if not re.fullmatch(IDENTIFIER, namespace):
        raise ValueError(f"the namespace must be a plain identifier, not {namespace!r}")
    return namespace


def create_table_statement(
    namespace: str, table: Column, columns: Column, pk: Column, options: Column
) -> Column:
    """Build a ``create table if not exists`` statement with varchar `columns`, appending `options` verbatim."""
    column_defs = F.transform(
        columns,
        lambda name: F.concat(
            name, F.when(name == pk, " varchar primary key").otherwise(" varchar")
        ),
    )
    return F.format_string(
        f"create table if not exists {validate_namespace(namespace)}.%s(%s)%s",
        table,
        F.array_join(column_defs, ","),
        F.coalesce(options, F.lit("")),
    )


def add_column_statement(namespace: str, table: Column, column: Column) -> Column:
    """Build an ``alter table`` statement that adds a varchar column if missing. Returns null if `column` is null."""
    prefix = F.lit(f"alter table {validate_namespace(namespace)}.")
    return F.concat(
        prefix, table, F.lit(" add if not exists "), column, F.lit(" varchar")
    )


def upsert_statement(
    namespace: str, table: Column, columns: Column, payload: Column
) -> Column:
    """Build an ``upsert into`` statement for the `columns` in `payload`. Quotes are doubled and null becomes ''."""
    present_columns = F.array_intersect(columns, F.map_keys(payload))
    values = F.transform(
        present_columns, lambda name: F.replace(payload[name], F.lit("'"), F.lit("''"))
    )
    return F.concat(
        F.lit(f"upsert into {validate_namespace(namespace)}."),
        table,
        F.lit("("),
        F.array_join(present_columns, ","),
        F.lit(") values('"),
        F.array_join(values, "','", null_replacement=""),
        F.lit("')"),
    )
