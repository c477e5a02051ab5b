"""Helpers for inspecting results and comparing them with DuckDB's output on the same inputs."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, with nulls first and timestamps in UTC."""
    rows = _to_tuples((df.selectExpr(*columns) if columns else df).toArrow())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_cell_values(cells_df: DataFrame) -> dict[tuple[str, str, str], str | None]:
    return {
        (sink, pk, col): val
        for sink, pk, col, val in collect_sorted(
            cells_df, "sink_table", "pk", "col", "val"
        )
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of `df`."""
    partition_sizes = Counter(
        row[0] for row in collect_sorted(df, "spark_partition_id()", "*")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite the given Parquet files with invalid data so that any attempt to read them fails."""
    bytes_written = [file.write_bytes(b"unreadable") for file in files]
    assert bytes_written


def _run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run `query` in DuckDB, with the tables in `data_dir` registered as views."""
    return _to_tuples(_run_duckdb_query(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = _run_duckdb_query(query, data_dir)
    actual_schema, expected_schema = (
        [f"{field.name} {field.type}" for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:5]}\nmissing: {list(expected_rows - actual_rows)[:5]}"
