"""Cutover from another loader: migrates its tables, resumes from its offsets and keeps serving its SQL consumers."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowferry.operators.catalog import get_existing_definitions
from rowferry.operators.joins import semi_join
from rowferry.operators.records import select_bodies
from rowferry.sinks.store import DimensionStore
from rowferry.sources.inputs import Inputs, Locations
from rowferry.streaming.consumers import ConsumerGroupOffsets
from rowferry.streaming.dimension_sync import DimensionSync, open_catalog_tables
from rowferry.streaming.runner import StreamOptions


def dim_takeover_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    group: str = "dim_loader",
    namespace: str | None = None,
) -> DataFrame:
    """Resume from the committed offsets of consumer `group` and maintain its dimension tables as catalog tables.

    The tables are seeded from ``sink_catalog`` and ``dim_store``, after which the job behaves like
    `dim_sync_stream`. They are created in `namespace`, which defaults to a name derived from a hash of `output`.
    Returns their non-null cells as read through SQL, plus a row with empty-string placeholders per empty table.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "dim_takeover_stream")
    store = DimensionStore(spark, output)
    if store.catalog.log.head() is None:
        store.catalog.append(get_existing_definitions(inputs.read("sink_catalog")))
    if store.versions.log.head() is None:
        store.seed(
            semi_join(
                inputs.read("dim_store"),
                store.catalog.read().select("sink_table", "col"),
            )
        )
    tables = open_catalog_tables(
        store, namespace or f"dims_{hashlib.sha256(output.encode()).hexdigest()[:12]}"
    )

    start_offsets = ConsumerGroupOffsets(
        spark, output, partial(inputs.read, "offset_commits"), group
    ).start
    sync = DimensionSync(store, partial(inputs.read, "rule_changes"), target=tables)
    sync.run(
        select_bodies(inputs.stream("change_feed", start_offsets)),
        options.under(output),
    )

    catalog = store.catalog.read()
    cells = tables.cells(catalog)
    empty_tables = catalog.select("sink_table").subtract(
        cells.select("sink_table").distinct()
    )
    return cells.union(empty_tables.selectExpr("sink_table", "''", "''", "''"))
