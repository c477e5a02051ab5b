import sqlite3
from contextlib import closing
from functools import partial

import duckdb
import pytest
from pyspark.errors import PythonException

from rowferry.operators.catalog import CATALOG_SCHEMA, TableDefinition
from rowferry.sinks.metastore import Namespace, build_merge_statement
from rowferry.sinks.parquet_namespace import ParquetNamespace
from rowferry.sinks.sql_store import DIALECTS, SqlStore
from tests.builders import create_df
from tests.comparing import collect_sorted

CELL_SCHEMA = "sink_table STRING, pk STRING, col STRING, val STRING"
COLUMN_NAMES = ("id", "kind", "Kind", 'say "x"')


@pytest.fixture
def catalog(spark):
    columns = [
        ("dim_t", name, ordinal, name == "id", 1, " VERSIONS = 2")
        for ordinal, name in enumerate(COLUMN_NAMES, 1)
    ]
    return create_df(spark, CATALOG_SCHEMA, columns)


def cells(spark, *rows: dict):
    return create_df(
        spark,
        CELL_SCHEMA,
        [
            ("dim_t", row["id"], name, value)
            for row in rows
            for name, value in row.items()
        ],
    )


def test_sql_store_upsert_accepts_arbitrary_text_and_preserves_omitted_columns(
    spark, catalog, tmp_path
):
    connect = partial(sqlite3.connect, tmp_path / "store.sqlite", timeout=60)
    store = SqlStore(connect, "main", DIALECTS["on-conflict"], connections=2)
    # This SQL injection payload is synthetic test data.
    sql_injection = "'); drop table dim_t; --"
    store.create_missing(catalog)
    assert (
        store.upsert(
            cells(spark, {"id": "1", "kind": "a", "Kind": sql_injection}, {"id": "2"}),
            catalog,
        )
        == 2
    )
    store.create_missing(catalog)
    assert (
        store.upsert(cells(spark, {"id": "1", "kind": None, 'say "x"': "木"}), catalog)
        == 1
    )
    assert store.upsert(cells(spark), catalog) == 0
    with closing(connect()) as connection:
        rows = connection.execute("select * from dim_t order by id").fetchall()
    assert rows == [("1", None, sql_injection, "木"), ("2", None, None, None)]


def test_sql_store_upsert_propagates_database_errors(spark, catalog, tmp_path):
    store = SqlStore(
        partial(sqlite3.connect, tmp_path / "store.sqlite"),
        "main",
        DIALECTS["on-conflict"],
        1,
    )
    with pytest.raises(PythonException, match="no such table"):
        store.upsert(cells(spark, {"id": "1"}), catalog)


def test_upsert_dialect_uppercases_identifiers_and_forwards_storage_options(
    spark, catalog, tmp_path
):
    statement_log = tmp_path / "statements"

    class RecordingConnection:
        def cursor(self):
            return self

        def execute(self, *statement_and_parameters):
            with statement_log.open("a") as log_file:
                print(*statement_and_parameters, file=log_file)

        executemany = execute
        commit = close = cursor

    store = SqlStore(RecordingConnection, "dims", connections=1)
    store.create_missing(catalog.filter("col_no <= 2"))
    store.upsert(cells(spark, {"id": "1", "kind": "it's"}), catalog)
    assert statement_log.read_text().splitlines() == [
        'create table if not exists dims."DIM_T"("ID" varchar primary key,"KIND" varchar) VERSIONS = 2',
        """upsert into dims."DIM_T"("ID","KIND") values(?,?) [['1', "it's"]]""",
    ]


def test_catalog_tables_use_string_columns_and_are_never_altered(
    spark, catalog, output
):
    namespace = Namespace("created_once", output)
    namespace.create_missing(catalog.filter("col_no <= 3"))
    namespace.create_missing(catalog)
    assert spark.table("created_once.dim_t").dtypes == [
        ("id", "string"),
        ("kind", "string"),
        ("Kind_", "string"),
    ]
    properties = dict(spark.sql("SHOW TBLPROPERTIES created_once.dim_t").collect())
    assert properties == {"key_column": "id", "sink_extend": " VERSIONS = 2"}


def test_parquet_upsert_scales_partition_count_and_rewrites_only_affected_partitions(
    spark, catalog, output
):
    namespace = ParquetNamespace("partitioned", output, partition_bytes=8000)
    namespace.create_missing(catalog)
    namespace.upsert(cells(spark, {"id": "first", "kind": "a", "Kind": "b"}), catalog)
    namespace.upsert(cells(spark, *({"id": str(n)} for n in range(3000))), catalog)
    files_before = set(spark.table("partitioned.dim_t").inputFiles())
    namespace.upsert(
        cells(spark, {"id": "first", "kind": None, 'say "x"': "木"}), catalog
    )
    namespace.upsert(cells(spark), catalog)

    table_df = spark.table("partitioned.dim_t")
    assert len(files_before) > 2
    assert len(files_before - set(table_df.inputFiles())) == 1
    assert collect_sorted(table_df.filter("id = 'first'").drop("_bucket")) == [
        ("first", None, "b", "木")
    ]
    assert collect_sorted(table_df, "count(*)", "count(DISTINCT id)") == [(3001, 3001)]


def test_parquet_namespace_registers_existing_tables_and_rejects_location_conflicts(
    spark, catalog, output
):
    first = ParquetNamespace("first_home", output)
    second = ParquetNamespace("second_home", output)
    first.create_missing(catalog)
    first.upsert(cells(spark, {"id": "1"}), catalog)
    second.create_missing(catalog)
    with pytest.raises(ValueError, match="exists already"):
        ParquetNamespace("second_home", f"{output}-other").upsert(
            cells(spark, {"id": "2"}), catalog
        )
    assert collect_sorted(second.cells(catalog)) == [("dim_t", "1", "id", "1")]


def test_merge_resolves_in_spark_but_requires_supported_table_format(
    spark, catalog, output
):
    namespace = Namespace("merged_into", output)
    namespace.create_missing(catalog)
    with pytest.raises(
        Exception, match="UNSUPPORTED_FEATURE.TABLE_OPERATION.*MERGE INTO"
    ):
        namespace.upsert(cells(spark, {"id": "1"}), catalog)


def test_merge_sets_only_columns_present_in_payload():
    statement = build_merge_statement(
        TableDefinition("dim_t", ["id", "a", "b"], "id", ""), "dim_t", "changes"
    )
    with duckdb.connect() as connection:
        connection.execute("""
            CREATE TABLE dim_t AS SELECT '1' AS id, 'old' AS a, 'old' AS b;
            CREATE TABLE changes AS FROM (VALUES
                ('dim_t', '1', MAP {'id': '1', 'a': NULL}),
                ('dim_t', '2', MAP {'id': '2', 'b': 'new'}),
                ('other', '3', MAP {'id': '3'})) AS changes(sink_table, pk, sent);
            CREATE MACRO map_contains_key(entries, name) AS map_contains(entries, name);
        """)
        connection.execute(statement.replace("`", '"'))
        assert connection.sql("FROM dim_t ORDER BY id").fetchall() == [
            ("1", None, "old"),
            ("2", None, "new"),
        ]
