"""Writable dimension store shared by batch merges and streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Location
from rowferry.functions.statements import validate_namespace
from rowferry.operators.catalog import CATALOG_SCHEMA, collect_columns
from rowferry.operators.cells import (
    STAMPED_SCHEMA,
    UpsertPolicy,
    drop_deleted_cells,
    pivot,
    stamp_stored,
    stamp_writes,
    winning_cells,
)
from rowferry.sinks.commits import Commit
from rowferry.sinks.names import ROW_KEY, column_identifiers
from rowferry.sinks.quarantine import Quarantine
from rowferry.sinks.snapshots import SinkTables
from rowferry.sinks.tables import AppendTable, MergeTable
from rowferry.sources.schemas import CELL_KEY_COLUMNS

_NAMESPACE_FILE = "_namespace"


class DimensionStore:
    """Keyed dimension tables with string columns, stored under one directory and committed together.

    ``cells`` holds the table data as versioned cells, partitioned by sink; ``catalog`` holds the table
    definitions, and ``quarantine`` holds rejected records.

    Writing with `by_key` also partitions cells by key, so `fetch` reads only the partitions for the requested keys.
    """

    def __init__(self, spark: SparkSession, path: str, by_key: bool = False):
        self.spark, self.path = spark, path
        layout = {
            "lookup_key": ["pk"] if by_key else [],
            "folder_by": "sink_table",
            "gather": True,
        }
        self.versions = MergeTable(
            spark, f"{path}/cells", STAMPED_SCHEMA, winning_cells, **layout
        )
        self.catalog = AppendTable(spark, f"{path}/catalog", CATALOG_SCHEMA)
        self.quarantine = Quarantine(spark, f"{path}/quarantine")

    def namespace(self, name: str | None = None) -> str | None:
        """Return the tables' catalog namespace: `name` if given, else the default. The first name is saved as default."""
        store_dir = Location(self.spark, self.path)
        if store_dir.has(_NAMESPACE_FILE):
            return name or store_dir.read_text(_NAMESPACE_FILE)
        if name:
            store_dir.publish_text(_NAMESPACE_FILE, validate_namespace(name))
        return name

    def seed(self, initial_cells: DataFrame) -> None:
        """Initialize the store from the cells of existing tables. No-op if the store already has a version."""
        self.versions.start_from(stamp_stored(initial_cells))

    def upsert(
        self,
        writes: DataFrame,
        token: str | None = None,
        policy: UpsertPolicy = UpsertPolicy(),
        **metadata,
    ) -> Commit:
        """Merge `writes` column by column. The merge is idempotent."""
        metadata |= {"has_deletions": True} if policy.apply_deletes else {}
        return self.versions.merge(stamp_writes(writes, policy), token, **metadata)

    def apply(
        self,
        records: DataFrame,
        token: str | None = None,
        policy: UpsertPolicy = UpsertPolicy(),
    ) -> Commit:
        """Upsert the valid writes in `records` and quarantine the records that have a rejection `reason`."""

        def upsert_writes(writes: DataFrame, last_arrival: int | None) -> Commit:
            high_watermark = max(
                {last_arrival, self.last_arrival()} - {None}, default=None
            )
            return self.upsert(writes, token, policy, last_arrival=high_watermark)

        return self.quarantine.sift(records, upsert_writes, token)

    def last_arrival(self) -> int | None:
        """Return the latest `arrived_at` of any record processed by `apply`, routed or not, in epoch microseconds."""
        head = self.versions.log.head()
        return head.notes.get("last_arrival") if head else None

    def cells(
        self,
        version: int | None = None,
        sink: str | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read versioned cells, including nulls, as of `version` (default latest). `sink` and `keys` filter them."""
        commit = (
            self.versions.log.head()
            if version is None
            else self.versions.log.get(version)
        )
        latest_cells = self.versions.read_commit(commit, sink, keys)
        if commit and commit.notes.get("has_deletions"):
            return drop_deleted_cells(latest_cells).filter("col IS NOT NULL")
        return latest_cells

    def touched_cells(self, commit: Commit) -> DataFrame:
        """Return the latest version, as of `commit`, of each cell that it wrote. Row deletions are not applied.

        No latest version can predate the commit's oldest cell, so the scan can skip nearly all earlier data.
        """
        added = self.versions.added_by(commit)
        if commit.parent is None or not commit.added:
            return added
        min_written_at = added.selectExpr("unix_micros(min(written_at))").first()[0]
        time_filter = f"written_at >= timestamp_micros({min_written_at})"
        return self.versions.read_commit(
            commit, keys=added.select(*CELL_KEY_COLUMNS), among=time_filter
        )

    def columns(
        self, version: int | None = None, sink: str | None = None
    ) -> dict[str, list[str]]:
        """Return column names per table, or only for `sink`: catalog columns first, then others found in its cells."""
        definitions = self.catalog.read()
        if sink is not None:
            definitions = definitions.filter(F.col("sink_table") == sink)
        return collect_columns(self.cells(version, sink), definitions)

    def table(self, sink: str, version: int | None = None) -> DataFrame:
        """Read a dimension table as one row per key, with the key in `ROW_KEY` and each sink column as a string."""
        columns = self.columns(version, sink)
        if sink not in columns:
            raise LookupError(f"the store has no table {sink}")
        return pivot(
            self.cells(version, sink), ROW_KEY, column_identifiers(columns[sink])
        )

    def fetch(
        self, sink: str, facts: DataFrame, join_key: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Look up the `sink` rows referenced by `join_key` in `facts`. `columns` maps selected columns to aliases."""
        cells = self.cells(sink=sink, keys=facts.select(F.col(join_key).alias("pk")))
        return pivot(cells.filter(F.col("col").isin(list(columns))), join_key, columns)

    def export(self, path: str, version: int | None = None) -> SinkTables:
        """Export all tables as of `version` (default latest) as plain Parquet for external tools."""
        version = self.versions.log.current().version if version is None else version
        tables = SinkTables(self.spark, path)
        tables.replace(self.cells(version), self.columns(version))
        return tables
