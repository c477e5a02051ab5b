"""Full rebuilds of dimension tables as plain Parquet, with each configured column stored as a string."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.catalog import get_sink_layouts
from rowferry.operators.cells import filled
from rowferry.operators.envelopes import parse_bodies, to_envelopes
from rowferry.operators.latest import aggregate_by_key
from rowferry.operators.routing import to_cells, route_and_validate, writes
from rowferry.operators.rows import build_final_images
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.commits import new_load_id
from rowferry.sinks.quarantine import Quarantine
from rowferry.sinks.snapshots import SinkTables, publish
from rowferry.sizes import collect_bounded
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    ROW_KEY_COLUMNS,
    RULE_FIELDS,
)
from rowferry.workspace import materialize, new_workspace_dir, run_concurrently


def _columns_by_sink(rules: DataFrame) -> dict[str, list[str]]:
    return dict(
        collect_bounded(
            get_sink_layouts(rules).select("sink_table", "columns"), "sink tables"
        )
    )


def rebuild_tables(
    feed: DataFrame,
    rules: DataFrame,
    output: str,
    databases: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
) -> SinkTables:
    """Rebuild the tables from the whole feed using column-level upserts, overwriting ``tables`` under `output`.

    If `databases` or `types` is given, only matching changes are applied. Invalid rules are written to
    ``unusable_rules``, and invalid records are appended to ``quarantine``.
    """
    spark = feed.sparkSession
    tables = SinkTables(spark, f"{output}/tables")
    quarantine = Quarantine(spark, f"{output}/quarantine")

    def write_tables(changes: DataFrame, _: int | None) -> None:
        if databases is not None:
            changes = changes.filter(F.col("source_db").isin(list(databases)))
        if types is not None:
            changes = changes.filter(F.col("change_type").isin(list(types)))
        columns = _columns_by_sink(rules)
        layouts = get_sink_layouts(rules).select("sink_table", "columns")
        tables.replace_rows(
            build_final_images(
                changes, layouts, max(map(len, columns.values()), default=1)
            ),
            columns,
        )

    invalid_rules = rules.filter("flaw IS NOT NULL").select(
        "rule_no", *RULE_FIELDS, "flaw"
    )
    publish_invalid_rules = partial(publish, invalid_rules, f"{output}/unusable_rules")
    validated = route_and_validate(parse_bodies(feed), rules).filter(
        "sink_table IS NOT NULL OR NOT is_envelope"
    )
    load_feed = partial(quarantine.sift, validated, write_tables)
    run_concurrently(spark, [publish_invalid_rules, load_feed])
    return tables


def dim_sync_batch(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Rebuild every dimension table from the whole feed using the rule snapshot.

    Each cell takes the last write to arrive, regardless of change type. Returns the non-null cells written.
    """
    inputs = Inputs(spark, data)
    output = output or new_workspace_dir(spark, "dim_sync_batch")
    return rebuild_tables(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules")), output
    ).cells()


def upsert_selected_sources(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    databases: Sequence[str] = ("shop",),
    types: Sequence[str] = ("insert", "update", "bootstrap-insert"),
) -> DataFrame:
    """Rebuild the tables from the given databases and change types only, so other changes cannot overwrite them.

    Returns the non-null cells of the written tables.
    """
    inputs = Inputs(spark, data)
    output = output or new_workspace_dir(spark, "upsert_selected_sources")
    rules = snapshot_rules(inputs.read("route_rules"))
    return rebuild_tables(
        inputs.read("change_feed"), rules, output, databases, types
    ).cells()


def _get_latest_writes(routed_writes: DataFrame, order: Sequence[str]) -> DataFrame:
    latest_write = F.max_by(F.struct("payload", *order), F.struct(*order))
    return aggregate_by_key(
        routed_writes, ROW_KEY_COLUMNS, latest_write.alias("last")
    ).select(*ROW_KEY_COLUMNS, "last.*")


def _overwrite_sink_tables(
    latest_writes: DataFrame, rules: DataFrame, output: str
) -> SinkTables:
    tables = SinkTables(latest_writes.sparkSession, f"{output}/tables")
    row_image_expr = "map_filter(payload, (name, value) -> value != '') AS image"
    tables.replace_rows(
        latest_writes.selectExpr(*ROW_KEY_COLUMNS, row_image_expr),
        _columns_by_sink(rules),
    )
    return tables


def upsert_whole_row(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Rebuild the tables so that the latest write per key replaces the whole row, clearing any columns it omits.

    Returns the non-null cells, each with the log position of that write.
    """
    inputs = Inputs(spark, data)
    rules = snapshot_rules(inputs.read("route_rules"))
    latest_writes = materialize(
        _get_latest_writes(writes(inputs.read("change_feed"), rules), ARRIVAL_ORDER)
    )
    _overwrite_sink_tables(
        latest_writes, rules, output or new_workspace_dir(spark, "upsert_whole_row")
    )
    return filled(to_cells(latest_writes, *POSITION_COLUMNS), *POSITION_COLUMNS)


def load_snapshots(
    sources: Mapping[str, DataFrame], rules: DataFrame, output: str
) -> SinkTables:
    """Load full source table snapshots, keyed by table name, by routing each row as an insert.

    The envelopes are saved as JSON Lines under ``envelopes`` so they can be replayed into the live topic.
    Snapshots are unordered, so rows that share a key are deduplicated with a hash as a deterministic tiebreaker.
    """
    envelope_dir = f"{output}/envelopes/load={new_load_id()}"
    reduce(
        DataFrame.union, (to_envelopes(df, name) for name, df in sources.items())
    ).write.text(envelope_dir)
    routed = writes(
        rules.sparkSession.read.text(envelope_dir).toDF("body"), rules
    ).withColumn("rank", F.xxhash64("body"))
    return _overwrite_sink_tables(_get_latest_writes(routed, ["rank"]), rules, output)


def first_load(
    spark: SparkSession,
    data: Locations,
    tables: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Bootstrap the dimension tables from full source table exports, before a change feed exists.

    `tables` are Parquet paths, each named after its source table. Returns the non-null cells written.
    """
    sources = {
        PurePosixPath(path).name.removesuffix(".parquet"): spark.read.parquet(path)
        for path in tables
    }
    rules = snapshot_rules(Inputs(spark, data).read("route_rules"))
    return load_snapshots(
        sources, rules, output or new_workspace_dir(spark, "first_load")
    ).cells()
