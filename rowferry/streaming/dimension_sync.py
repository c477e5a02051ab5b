"""Streaming dimension sync: applies routing rules to change envelopes and upserts them into dimension tables."""

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.catalog import new_columns, new_tables, with_schema_mismatches
from rowferry.operators.cells import UpsertPolicy, filled
from rowferry.operators.envelopes import parse_bodies
from rowferry.operators.records import select_bodies
from rowferry.operators.routing import route_and_validate, writes
from rowferry.operators.rules import build_rule_versions, snapshot_rules
from rowferry.sinks.commits import Commit
from rowferry.sinks.parquet_namespace import ParquetNamespace
from rowferry.sinks.store import DimensionStore
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import CELL_KEY_COLUMNS, POSITION_COLUMNS, ROW_KEY_COLUMNS
from rowferry.streaming.rule_state import RuleWatcher
from rowferry.streaming.runner import StreamOptions, run_stream
from rowferry.workspace import materialize, new_workspace_dir

# Rejection reason for a write that doesn't match a fixed-schema table.
_SCHEMA_MISMATCH_SQL = """
    CASE WHEN wrong_key THEN 'wrong_key'
         WHEN arrays_overlap(unknown_names, map_keys(data)) THEN 'unknown_column' END
"""


class KeyedStore(Protocol):
    """Target tables for downstream consumers, such as a `SqlStore` or a catalog `Namespace`."""

    def create_missing(self, catalog: DataFrame) -> None:
        """Create the tables defined in `catalog`, leaving existing tables unchanged."""

    def upsert(self, cells: DataFrame, catalog: DataFrame) -> object:
        """Upsert `cells`, which must be unique per row and column. Other columns keep their values."""


class DimensionSync:
    """Upserts each batch into `store`, routing every record by the rule in effect at its arrival time.

    A table is created as soon as a valid rule references it, even while the feed is idle. By default that
    rule permanently fixes its schema and key, and mismatched writes are quarantined in full. With
    `evolve`, columns from later rules are added, and no write is rejected for a schema mismatch.
    `print_rows` sets how many routed rows to print per batch.

    If given, `target` receives the same tables and the resolved value of every cell a batch affected.
    It therefore needs no ordering logic, and late or duplicate records can't revert it to stale values.
    """

    def __init__(
        self,
        store: DimensionStore,
        read_rule_changes: Callable[[], DataFrame],
        evolve: bool = False,
        print_rows: int = 0,
        target: KeyedStore | None = None,
    ):
        self.store = store
        self.evolve = evolve
        self.print_rows = print_rows
        self.target = target
        self._rules = RuleWatcher(
            read_rule_changes, store.path, store.last_arrival, self._provision
        )

    def _provision(self, versions: DataFrame) -> DataFrame:
        catalog = self.store.catalog
        catalog.append(
            (new_columns if self.evolve else new_tables)(catalog.read(), versions)
        )
        if self.target:
            self.target.create_missing(catalog.read())
        return (
            versions
            if self.evolve
            else with_schema_mismatches(versions, catalog.read())
        )

    def _triage(self, records: DataFrame) -> DataFrame:
        parsed = parse_bodies(records)
        rules = self._rules.versions()
        if self.evolve:
            return route_and_validate(parsed, rules)
        validated = route_and_validate(parsed, rules, "wrong_key", "unknown_names")
        return validated.withColumn(
            "reason", F.coalesce("reason", F.expr(_SCHEMA_MISMATCH_SQL))
        )

    def apply(self, records: DataFrame, token: str) -> Commit:
        validated = self._triage(records)
        if self.print_rows:
            routed = validated.filter("pk IS NOT NULL AND reason IS NULL")
            routed.select(*POSITION_COLUMNS, *ROW_KEY_COLUMNS, "payload").show(
                self.print_rows, truncate=False
            )
        commit = self.store.apply(validated, token)
        if self.target and commit.added:
            self.target.upsert(
                self.store.touched_cells(commit), self.store.catalog.read()
            )
        return commit

    def run(self, records: DataFrame, options: StreamOptions) -> None:
        """Process the `records` stream, resuming from the checkpoint."""
        run_stream(records, self.apply, options, on_idle=self._rules.versions)


def open_catalog_tables(
    store: DimensionStore, namespace: str | None = None
) -> ParquetNamespace | None:
    """Return session catalog tables seeded from `store`, or None if no `namespace` is given or stored."""
    if not (namespace := store.namespace(namespace)):
        return None
    tables = ParquetNamespace(namespace, f"{store.path}/tables")
    if store.versions.log.head() and not tables.has_had_upserts(store.spark):
        tables.create_missing(store.catalog.read())
        tables.upsert(store.cells(), store.catalog.read())
    return tables


def dim_sync_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    print_rows: int = 0,
    namespace: str | None = None,
) -> DataFrame:
    """Stream the feed through dynamic routing rules into keyed tables created on demand.

    Each cell is last-write-wins by arrival order. A null or empty string clears the cell, and columns omitted
    from a write keep their values. Once this job or `sink_provision` has been given a `namespace`, the tables
    can be queried there with SQL. Returns the non-null cells of the `DimensionStore` at `output`.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "dim_sync_stream")
    store = DimensionStore(spark, output)
    target = open_catalog_tables(store, namespace)
    sync = DimensionSync(
        store,
        partial(inputs.read, "rule_changes"),
        print_rows=print_rows,
        target=target,
    )
    sync.run(select_bodies(inputs.stream("change_feed")), options.under(output))
    return filled(store.cells())


def dim_sync_evolving_schema(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the feed into a copy of the existing tables, adding tables and columns as the rules change.

    New columns are not backfilled, and columns are never dropped. Returns the non-null cells.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "dim_sync_evolving_schema")
    store = DimensionStore(spark, output)
    store.seed(inputs.read("dim_store"))
    sync = DimensionSync(store, partial(inputs.read, "rule_changes"), evolve=True)
    sync.run(select_bodies(inputs.stream("change_feed")), options.under(output))
    return filled(store.cells())


def upsert_event_time_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the feed into tables, resolving conflicts by latest event time instead of arrival order.

    A late record never overwrites a newer value, but still updates cells that have no newer write.
    Returns the non-null cells, each with its write timestamp as `changed_at`.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "upsert_event_time_stream")
    store = DimensionStore(spark, output)
    rules = snapshot_rules(inputs.read("route_rules"))

    def upsert_batch(records: DataFrame, token: str) -> None:
        store.apply(
            route_and_validate(parse_bodies(records), rules),
            token,
            UpsertPolicy(by_event_time=True),
        )

    run_stream(
        select_bodies(inputs.stream("change_feed")), upsert_batch, options.under(output)
    )
    return filled(store.cells(), "written_at AS changed_at")


def replay_schema_mismatches(
    store: DimensionStore, rule_changes: DataFrame
) -> DataFrame:
    """Add all columns from the rule history to `store`, then replay the writes rejected for unknown columns.

    Writes keep their original arrival order, so newer values are preserved. Returns the cells set by the replay.
    """
    versions = materialize(build_rule_versions(rule_changes))
    store.catalog.append(new_columns(store.catalog.read(), versions))
    rejected = store.quarantine.read(only="unknown_column")
    latest_cells = store.touched_cells(store.upsert(writes(rejected, versions)))
    if tables := open_catalog_tables(store):
        tables.create_missing(store.catalog.read())
        tables.add_missing_columns(store.catalog.read())
        tables.upsert(latest_cells, store.catalog.read())
    return latest_cells.join(rejected, list(POSITION_COLUMNS), "left_semi").select(
        *CELL_KEY_COLUMNS, "val", *POSITION_COLUMNS
    )


def quarantine_replay(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Replay the writes that `dim_sync_stream` quarantined because a rule listed columns missing from its table.

    The stream using `output` and `checkpoint` must be stopped; this job first runs it over all available
    input. Returns the recovered cells, each with the position of its source record.
    """
    output = output or new_workspace_dir(spark, "quarantine_replay")
    dim_sync_stream(spark, data, output, StreamOptions(checkpoint))
    return replay_schema_mismatches(
        DimensionStore(spark, output), Inputs(spark, data).read("rule_changes")
    )
