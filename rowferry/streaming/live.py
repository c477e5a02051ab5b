"""Dimension sync across live systems: a message broker, a configuration database and an external keyed store."""

from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rowferry.functions.statements import DEFAULT_NAMESPACE
from rowferry.operators.cells import filled
from rowferry.operators.records import select_bodies
from rowferry.properties import read_properties
from rowferry.sinks.sql_store import DIALECTS, SqlStore
from rowferry.sinks.store import DimensionStore
from rowferry.sinks.tables import AppendTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.jdbc import read_rule_table, snapshot_as_changes
from rowferry.sources.schemas import SCHEMAS
from rowferry.streaming.dimension_sync import DimensionSync, KeyedStore
from rowferry.streaming.runner import StreamOptions


class LiveSync:
    """Syncs the `target` tables with the feed, using an initial rule snapshot plus incremental rule changes.

    `read_rule_table` is called only on the first run; later changes come from the ``rule_changes``
    input. A `DimensionSync`, with its store under `output`, determines what is written to `target`.
    """

    def __init__(
        self,
        inputs: Inputs,
        output: str,
        read_rule_table: Callable[[], DataFrame],
        target: KeyedStore,
        print_rows: int = 0,
    ):
        self.inputs, self.output = inputs, output
        self.store = DimensionStore(inputs.spark, output)
        self._read_rule_table = read_rule_table
        self._snapshot = AppendTable(
            inputs.spark, f"{output}/rule_snapshot", SCHEMAS["rule_changes"]
        )
        self._sync = DimensionSync(
            self.store, self._rule_changes, print_rows=print_rows, target=target
        )

    def _rule_changes(self) -> DataFrame:
        return self._snapshot.read().unionByName(self.inputs.read("rule_changes"))

    def run(self, options: StreamOptions = StreamOptions()) -> DataFrame:
        """Consume the feed, resuming from the checkpoint, and return the non-null cells written to `target`."""
        if self._snapshot.log.head() is None:
            self._snapshot.append(snapshot_as_changes(self._read_rule_table()))
        self._sync.run(
            select_bodies(self.inputs.stream("change_feed")), options.under(self.output)
        )
        return filled(self.store.cells())


def dim_sync_live(
    spark: SparkSession,
    data: Locations,
    output: str,
    rules_url: str,
    rules_table: str,
    store_module: str,
    store_url: str,
    options: StreamOptions = StreamOptions(),
    rules_properties: str | None = None,
    store_properties: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    dialect: str = "upsert",
    connections: int = 20,
    print_rows: int = 0,
) -> DataFrame:
    """Sync the feed to an external SQL store, using routing rules from a configuration database.

    The initial rules are read from `rules_table` at the JDBC URL `rules_url`. Store connections are opened by
    passing `store_url` to ``connect`` in the DB-API module `store_module`. `dialect` is ``upsert`` or
    ``on-conflict``. Credentials are read from the `rules_properties` and `store_properties` files.
    """
    if dialect not in DIALECTS:
        raise ValueError(
            f"the dialect must be one of {', '.join(DIALECTS)}, not {dialect!r}"
        )
    connect = partial(
        import_module(store_module).connect,
        store_url,
        **read_properties(store_properties),
    )
    target = SqlStore(connect, namespace, DIALECTS[dialect], connections)
    read_rules = partial(
        read_rule_table,
        spark,
        rules_url,
        rules_table,
        read_properties(rules_properties),
    )
    return LiveSync(Inputs(spark, data), output, read_rules, target, print_rows).run(
        options
    )
