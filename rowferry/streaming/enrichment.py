"""Enrichment of streaming facts with processing-time dimension lookups."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.joins import lookup
from rowferry.operators.records import select_bodies
from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.plans.dimensions.shop import order_lines
from rowferry.sinks.store import DimensionStore
from rowferry.sinks.tables import RecordTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import POSITION_COLUMNS, RECORD_SCHEMA
from rowferry.streaming.runner import StreamOptions, run_stream
from rowferry.workspace import cached, materialize

_LINE_COLUMNS = (
    "line_id",
    "sku_id",
    "member_id",
    "sku_title",
    "sku_price",
    "member_level",
)


class OrderLineEnrichment:
    """Appends each new order line, enriched with the current SKU title, SKU price and member level from `store`."""

    def __init__(self, spark: SparkSession, output: str, store: DimensionStore):
        schema = ", ".join(
            [RECORD_SCHEMA, *(f"{name} STRING" for name in _LINE_COLUMNS)]
        )
        self.lines = RecordTable(spark, f"{output}/order_lines", schema)
        self.store = store

    def apply(self, records: DataFrame, token: str) -> None:
        with cached(order_lines(records)) as lines:
            skus = self.store.fetch(
                "dim_sku", lines, "sku_id", {"title": "sku_title", "price": "sku_price"}
            )
            members = self.store.fetch(
                "dim_member", lines, "member_id", {"level": "member_level"}
            )
            with_skus = lookup(lines, skus, ["sku_id"], POSITION_COLUMNS)
            self.lines.append(
                lookup(with_skus, members, ["member_id"], POSITION_COLUMNS), token
            )


def order_line_enrich_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Update a copy of the dimension tables, then use it to enrich the stream of order lines.

    Each step is a stream with its own checkpoint, so a restart reads only new records. With
    `follow`, each batch updates the dimensions before running its lookups. Lines with no matching
    dimension row are kept with null attributes. Returns all enriched lines.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "order_line_enrich_stream")
    store = DimensionStore(spark, f"{output}/dimensions", by_key=True)
    store.seed(inputs.read("dim_store"))
    enrichment = OrderLineEnrichment(spark, output, store)
    feed = select_bodies(inputs.stream("change_feed"))
    rules = materialize(snapshot_rules(inputs.read("route_rules")))

    def update_dimensions(records: DataFrame, token: str) -> None:
        store.upsert(writes(records, rules), token)

    def enrich_batch(records: DataFrame, token: str) -> None:
        if options.follow:
            update_dimensions(records, token)
        enrichment.apply(records, token)

    checkpoint = options.under(output).checkpoint
    if run_stream(
        feed,
        update_dimensions,
        replace(options, checkpoint=f"{checkpoint}/dimensions", follow=False),
    ):
        run_stream(
            feed, enrich_batch, replace(options, checkpoint=f"{checkpoint}/order_lines")
        )
    return enrichment.lines.read().drop("arrived_at")
