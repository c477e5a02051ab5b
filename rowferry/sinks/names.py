"""Sanitize and quote table and column names from routing rules for use in Spark and SQL stores."""

from collections.abc import Iterable, Sequence

from rowferry.operators.catalog import TableDefinition

# Generic row key column, needed because the sources of a sink may use different key columns.
ROW_KEY = "_pk"
# Partition column for catalog tables.
BUCKET = "_bucket"


def sql_name(identifier: str) -> str:
    """Quote a string as a Spark SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """Quote a string as a Spark SQL literal, escaping ``{`` to prevent ``${...}`` variable substitution."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def _make_unique_identifiers(names: Iterable[str]) -> list[str]:
    """Return a unique, Spark-safe identifier for each name.

    Spark and many SQL stores are case-insensitive, so ``Kind`` after ``kind`` becomes ``Kind_``.
    """
    seen: dict[str, str] = {}
    for name in names:
        identifier = name.replace("${", "$_{") or "_"
        while identifier.lower() in seen:
            identifier += "_"
        seen[identifier.lower()] = identifier
    return list(seen.values())


def tables_by_identifier(
    tables: Sequence[TableDefinition],
) -> dict[str, TableDefinition]:
    """Index table definitions by their unique identifier within a namespace."""
    return dict(
        zip(
            _make_unique_identifiers(table.name for table in tables),
            tables,
            strict=True,
        )
    )


def column_identifiers(names: Sequence[str]) -> dict[str, str]:
    """Map a sink's column names to unique identifiers that don't collide with `ROW_KEY` or `BUCKET`."""
    return dict(
        zip(names, _make_unique_identifiers([ROW_KEY, BUCKET, *names])[2:], strict=True)
    )
