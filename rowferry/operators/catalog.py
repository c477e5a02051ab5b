"""Sink table definitions (one row per column) and their derivation from routing rules."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.operators.rules import usable
from rowferry.sizes import collect_bounded
from rowferry.sources.schemas import SCHEMAS

CATALOG_SCHEMA = f"{SCHEMAS['sink_catalog']}, created_seq BIGINT, sink_extend STRING"

_PUT_ORDER_COLUMNS = ("valid_from", "seq")


@dataclass(frozen=True)
class TableDefinition:
    name: str
    columns: list[str]
    key_column: str
    storage_options: str


def collect_definitions(catalog: DataFrame) -> list[TableDefinition]:
    """Collect the table definitions in `catalog` in creation order, for issuing one statement per table."""
    tables = catalog.groupBy("sink_table").agg(
        F.expr("array_sort(collect_list(struct(col_no, col))).col"),
        F.expr("max(if(is_key, col, ''))"),
        F.expr("coalesce(min_by(sink_extend, col_no), '')"),
        F.expr("min_by(created_seq, col_no) AS created_seq"),
    )
    sorted_tables = tables.orderBy("created_seq", "sink_table").drop("created_seq")
    return [
        TableDefinition(*row) for row in collect_bounded(sorted_tables, "sink tables")
    ]


def collect_columns(
    cells: DataFrame, catalog: DataFrame | None = None
) -> dict[str, list[str]]:
    """Collect each sink's columns: those in `catalog` in catalog order, then any others in `cells` sorted by name."""
    columns = cells.selectExpr("sink_table", "col", "int(NULL) AS col_no")
    if catalog is not None:
        columns = columns.unionByName(catalog.select(columns.columns))
    column_positions = columns.groupBy("sink_table", "col").agg(
        F.min("col_no").alias("col_no")
    )
    sorted_columns = F.expr(
        "array_sort(collect_list(struct(col_no IS NULL, col_no, col))).col"
    )
    return dict(
        collect_bounded(
            column_positions.groupBy("sink_table").agg(sorted_columns), "sink tables"
        )
    )


def get_existing_definitions(sink_catalog: DataFrame) -> DataFrame:
    """Return the definitions of pre-existing tables, which were not created by a rule."""
    return sink_catalog.selectExpr(
        "*", "bigint(NULL) AS created_seq", "string(NULL) AS sink_extend"
    )


def _explode_listed_columns(puts: DataFrame) -> DataFrame:
    return puts.selectExpr(
        "sink_table",
        "key_column",
        "sink_extend",
        *_PUT_ORDER_COLUMNS,
        "posexplode(names) AS (place, col)",
    )


def new_tables(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the columns of tables named by rules but missing from `catalog`. The first usable put defines a table."""
    table_window = Window.partitionBy("sink_table").orderBy(*_PUT_ORDER_COLUMNS)
    first_puts = (
        usable(versions)
        .withColumn("age", F.row_number().over(table_window))
        .filter("age = 1")
    )
    return _explode_listed_columns(
        first_puts.join(catalog, "sink_table", "left_anti")
    ).selectExpr(
        "sink_table",
        "col",
        "place + 1 AS col_no",
        "col = key_column AS is_key",
        "seq AS created_seq",
        "sink_extend",
    )


def new_columns(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """Like `new_tables`, but also include columns added by any usable put, numbered after the existing columns."""
    table_window = Window.partitionBy("sink_table").orderBy(
        *_PUT_ORDER_COLUMNS, "place"
    )
    occurrence = F.row_number().over(
        Window.partitionBy("sink_table", "col").orderBy(*_PUT_ORDER_COLUMNS)
    )
    rule_columns = _explode_listed_columns(usable(versions)).select(
        "*",
        F.first("key_column").over(table_window).alias("table_key"),
        occurrence.alias("mention"),
    )
    missing_columns = rule_columns.filter("mention = 1").join(
        catalog, ["sink_table", "col"], "left_anti"
    )
    table_widths = catalog.groupBy("sink_table").agg(F.max("col_no").alias("width"))
    return missing_columns.join(table_widths, "sink_table", "left").select(
        "sink_table",
        "col",
        (F.coalesce("width", F.lit(0)) + F.row_number().over(table_window)).alias(
            "col_no"
        ),
        F.expr("width IS NULL AND col = table_key AS is_key"),
        F.col("seq").alias("created_seq"),
        "sink_extend",
    )


def with_schema_mismatches(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check rules against `catalog`, adding `has_table`, `wrong_key` and `unknown_names` (columns not in the table)."""
    tables = catalog.groupBy("sink_table").agg(
        F.collect_list("col").alias("table_columns"),
        F.expr("max(if(is_key, col, NULL)) AS table_key"),
    )
    return rules.join(tables, "sink_table", "left").selectExpr(
        "* EXCEPT (table_columns, table_key)",
        "table_columns IS NOT NULL AS has_table",
        "key_column IS DISTINCT FROM table_key AS wrong_key",
        "coalesce(array_except(names, table_columns), names) AS unknown_names",
    )


def get_sink_layouts(rules: DataFrame) -> DataFrame:
    """Return each sink's `columns` across the usable rules in a snapshot, with the first rule's key and options."""
    rules_by_sink = usable(rules).groupBy("sink_table")
    return rules_by_sink.agg(
        F.expr(
            "array_distinct(flatten(array_sort(collect_list(struct(rule_no, names))).names)) AS columns"
        ),
        F.expr("min_by(key_column, rule_no) AS key_column"),
        F.expr("min_by(sink_extend, rule_no) AS sink_extend"),
    )
