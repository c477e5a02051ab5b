"""Merge changes into existing dimension tables.

Each job merges into the `DimensionStore` at `output`. A new store is seeded from ``dim_store``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.cells import UpsertPolicy, filled
from rowferry.operators.envelopes import parse_bodies
from rowferry.operators.latest import latest
from rowferry.operators.records import decode_raw_records
from rowferry.operators.routing import to_cells, route_and_validate
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.snapshots import publish
from rowferry.sinks.store import DimensionStore
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import CELL_KEY_COLUMNS, POSITION_COLUMNS, ROW_KEY_COLUMNS
from rowferry.workspace import cached, new_workspace_dir, run_concurrently


def _merge_feed(inputs: Inputs, output: str, policy: UpsertPolicy) -> DataFrame:
    store = DimensionStore(inputs.spark, output)
    store.seed(inputs.read("dim_store"))
    rules = snapshot_rules(inputs.read("route_rules"))
    store.apply(
        route_and_validate(parse_bodies(inputs.read("change_feed")), rules),
        policy=policy,
    )
    return store.cells()


def dim_sync_merge_existing(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Atomically merge the feed into the existing tables using column-level upserts.

    Returns all cells, including nulls, each with the log position of the record that wrote it, if any.
    """
    output = output or new_workspace_dir(spark, "dim_sync_merge_existing")
    return _merge_feed(Inputs(spark, data), output, UpsertPolicy()).select(
        *CELL_KEY_COLUMNS, "val", "written_at", *POSITION_COLUMNS
    )


def upsert_with_deletes(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Merge the feed into the existing tables, applying deletes so that they mirror the source.

    A re-created row contains only values written after its deletion. Returns the non-null cells.
    """
    output = output or new_workspace_dir(spark, "upsert_with_deletes")
    return filled(
        _merge_feed(Inputs(spark, data), output, UpsertPolicy(apply_deletes=True))
    )


def filter_newer_than_stored(
    dead_letter_writes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each cell's latest dead-letter value and its `stored_val`, unless the stored value is at least as recent."""
    order_columns = ("arrived_at", "parked_id")
    candidates = latest(
        to_cells(dead_letter_writes, *order_columns), CELL_KEY_COLUMNS, order_columns
    )
    existing = stored.selectExpr(
        *CELL_KEY_COLUMNS, "val AS stored_val", "written_at AS stored_at"
    )
    return candidates.join(existing, list(CELL_KEY_COLUMNS), "left").filter(
        "stored_at IS NULL OR arrived_at > stored_at"
    )


def replay_parked(
    dead_letters: DataFrame, rules: DataFrame, store: DimensionStore, output: str
) -> DataFrame:
    """Merge dead-letter records that are now valid and routable into `store`, and return the upserted cells.

    Under `output`, writes those cells to ``applied`` and rejected records to ``still_parked``, partitioned by reason.
    """
    validated = route_and_validate(
        parse_bodies(decode_raw_records(dead_letters), exact_numbers=True), rules
    )
    reason = "CASE WHEN reason IS NOT NULL THEN reason WHEN sink_table IS NULL THEN 'no_usable_rule' END AS reason"
    null_body_records = dead_letters.filter("raw_body IS NULL").withColumn(
        "reason", F.lit("null_body")
    )
    with cached(
        validated.selectExpr(*dead_letters.columns, *ROW_KEY_COLUMNS, "payload", reason)
    ) as results:
        updates = filter_newer_than_stored(
            results.filter("reason IS NULL"), store.cells()
        )
        rejected = (
            results.filter("reason IS NOT NULL")
            .select(null_body_records.columns)
            .unionByName(null_body_records)
        )
        publish_updates = partial(publish, updates, f"{output}/applied")
        publish_rejected = partial(
            publish, rejected, f"{output}/still_parked", folder_by="reason"
        )
        applied, _ = run_concurrently(
            dead_letters.sparkSession, [publish_updates, publish_rejected]
        )
    null_position = dict.fromkeys(POSITION_COLUMNS, F.lit(None).cast("bigint"))
    store.versions.merge(
        applied.withColumns({"written_at": F.col("arrived_at"), **null_position})
    )
    return applied.select(*CELL_KEY_COLUMNS, "val", "stored_val", "parked_id")


def parked_replay(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Replay dead-letter records (``parked_records``) into the existing tables without overwriting newer values.

    Returns the upserted cells with their previous values. The replay is idempotent, so a rerun changes no cells.
    """
    inputs = Inputs(spark, data)
    output = output or new_workspace_dir(spark, "parked_replay")
    store = DimensionStore(spark, output)
    store.seed(inputs.read("dim_store"))
    return replay_parked(
        inputs.read("parked_records"),
        snapshot_rules(inputs.read("route_rules")),
        store,
        output,
    )
