"""The web shop's denormalized SKU table and point-in-time enrichment of its order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import as_boolean, as_money, as_whole_number
from rowferry.operators.envelopes import prefilter_by_keywords, parse_headers
from rowferry.operators.joins import lookup
from rowferry.operators.rows import get_column_changes, get_current_rows, lookup_as_of
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.snapshots import publish
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER
from rowferry.workspace import materialize, new_workspace_dir

# Name lookups for the wide SKU table, as (SKU foreign key, dimension table,
# dimension column, output column).
SKU_NAME_LOOKUPS = (
    ("product_id", "dim_product", "title", "product_title"),
    ("brand_id", "dim_brand", "name", "brand_name"),
    ("category_id", "dim_category", "name", "category_name"),
)


def denormalize_skus(stored: DataFrame, feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one typed row per current SKU. Invalid values and unmatched foreign keys yield nulls, never errors."""
    foreign_keys, sinks, name_columns, output_columns = zip(*SKU_NAME_LOOKUPS)
    columns = sorted(
        {"title", "price", "stock", "on_sale", *foreign_keys, *name_columns}
    )
    rows = materialize(
        get_current_rows(stored, feed, rules, ["dim_sku", *sinks], columns)
    )
    skus = rows.filter("sink_table = 'dim_sku'")
    for foreign_key, sink, column, output_column in SKU_NAME_LOOKUPS:
        names = rows.filter(F.col("sink_table") == sink).selectExpr(
            f"pk AS {foreign_key}", f"{column} AS {output_column}"
        )
        skus = lookup(skus, names, [foreign_key], ["pk"])
    return skus.select(
        F.col("pk").alias("sku_id"),
        "title",
        as_money(F.col("price")).alias("price"),
        as_whole_number(F.col("stock")).alias("stock"),
        as_boolean(F.col("on_sale")).alias("on_sale"),
        *output_columns,
    )


def dim_sku_wide(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write the SKU dimension as a typed, wide table with product, brand and category names."""
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    skus = denormalize_skus(inputs.read("dim_store"), inputs.read("change_feed"), rules)
    return publish(skus, output or new_workspace_dir(spark, "dim_sku_wide"))


def order_lines(records: DataFrame) -> DataFrame:
    """Extract ``order_line`` inserts with their arrival order and foreign keys. Redeliveries are not deduplicated."""
    parsed = parse_headers(
        prefilter_by_keywords(records, ["order_line"]), ["id", "sku_id", "member_id"]
    )
    inserts = parsed.filter(
        "is_envelope AND source_table = 'order_line' AND change_type = 'insert'"
    )
    return inserts.selectExpr(
        *ARRIVAL_ORDER, "data.id AS line_id", "data.sku_id", "data.member_id"
    )


def enrich_order_lines_as_of(
    stored: DataFrame, feed: DataFrame, rules: DataFrame
) -> DataFrame:
    """Enrich each order line with the price, brand name and member level in effect just before it arrived."""
    sinks = ["dim_sku", "dim_brand", "dim_member"]
    columns = ["price", "brand_id", "name", "level"]
    changes = materialize(get_column_changes(stored, feed, rules, sinks, columns))
    lines = order_lines(feed)
    lines = lookup_as_of(
        lines,
        "sku_id",
        changes,
        "dim_sku",
        {"price": "sku_price", "brand_id": "brand_id"},
    )
    lines = lookup_as_of(
        lines, "brand_id", changes, "dim_brand", {"name": "brand_name"}
    )
    lines = lookup_as_of(
        lines, "member_id", changes, "dim_member", {"level": "member_level"}
    )
    return lines.select(
        "shard",
        "log_offset",
        "line_id",
        "sku_id",
        "sku_price",
        "brand_name",
        "member_level",
    )


def order_line_enrich_as_of(spark: SparkSession, data: Locations) -> DataFrame:
    """Enrich order lines with dimension values as of their arrival time, so that backfills are reproducible."""
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    return enrich_order_lines_as_of(
        inputs.read("dim_store"), inputs.read("change_feed"), rules
    )
