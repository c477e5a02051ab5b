"""Replay the feed against two rule sets at once. Each job parses the feed only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.envelopes import prefilter_by_tables, parse_bodies
from rowferry.operators.joins import lookup
from rowferry.operators.latest import latest
from rowferry.operators.records import deduplicate_records
from rowferry.operators.routing import KEY_VALUE, to_cells, with_rule
from rowferry.operators.rules import (
    get_final_rules,
    build_rule_versions,
    snapshot_rules,
    usable,
)
from rowferry.sinks.snapshots import publish
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, CELL_KEY_COLUMNS, POSITION_COLUMNS
from rowferry.workspace import materialize, new_workspace_dir


def _with_written_columns(
    envelopes: DataFrame, rules: DataFrame, output_column: str
) -> DataFrame:
    """Add an array of the columns each envelope writes under `rules`, empty if it produces no write."""
    written_columns_sql = f"nvl2({KEY_VALUE}, array_intersect(names, map_keys(data)), array()) AS {output_column}"
    joined = with_rule(envelopes, usable(rules), ["names", "key_column"])
    return joined.selectExpr("* EXCEPT (names, key_column)", written_columns_sql)


def compare_rules(
    feed: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Return each source table's sink and write count under both rule sets, and the number of cells gained and lost."""
    routed_tables = (
        usable(old_rules)
        .select("source_table")
        .union(usable(new_rules).select("source_table"))
    )
    envelopes = parse_bodies(prefilter_by_tables(feed, routed_tables)).filter(
        "is_envelope"
    )
    comparison = _with_written_columns(
        _with_written_columns(envelopes, old_rules, "old_names"), new_rules, "new_names"
    )
    cell_counts = deduplicate_records(
        comparison,
        "source_table",
        F.expr("size(old_names) AS old_cells"),
        F.expr("size(new_names) AS new_cells"),
        F.expr("size(array_intersect(old_names, new_names)) AS shared_cells"),
    )
    table_stats = cell_counts.groupBy("source_table").agg(
        F.expr("count_if(old_cells > 0) AS old_writes"),
        F.expr("count_if(new_cells > 0) AS new_writes"),
        F.expr("sum(new_cells - shared_cells) AS cells_gained"),
        F.expr("sum(old_cells - shared_cells) AS cells_lost"),
    )
    count_columns = table_stats.columns[1:]
    for rules, sink_alias in ((old_rules, "old_sink"), (new_rules, "new_sink")):
        sinks = usable(rules).selectExpr("source_table", f"sink_table AS {sink_alias}")
        table_stats = lookup(table_stats, sinks, ["source_table"], ["source_table"])
    return table_stats.filter("old_writes + new_writes > 0").select(
        "source_table", "old_sink", "new_sink", *count_columns
    )


def rule_change_impact(spark: SparkSession, data: Locations) -> DataFrame:
    """Dry run: show what each source table would gain or lose if the final rules replaced the snapshot."""
    inputs = Inputs(spark, data)
    old_rules = snapshot_rules(inputs.read("route_rules"))
    new_rules = get_final_rules(inputs.read("rule_changes"))
    return compare_rules(inputs.read("change_feed"), old_rules, new_rules)


def find_missed_cells(feed: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Return timestamped cells that a live job dropped for lack of a usable rule and that were never superseded.

    Each envelope is routed by the usable rule in effect when it arrived, falling back to its table's
    final rule. A cell is missing from the store if its latest write used the fallback.
    """
    versions = materialize(usable(build_rule_versions(rule_changes)))
    rule_sql = "struct(sink_table, names, key_column)"
    envelopes = parse_bodies(prefilter_by_tables(feed, versions)).filter("is_envelope")
    joined = with_rule(envelopes, versions, [f"{rule_sql} AS live_rule"])
    final_versions = versions.filter("ended_by IS NULL").drop("valid_from", "valid_to")
    joined = with_rule(joined, final_versions, [f"{rule_sql} AS final_rule"])
    routed = (
        joined.withColumn("rule", F.coalesce("live_rule", "final_rule"))
        .selectExpr(*ARRIVAL_ORDER, "data", "rule.*", "live_rule IS NULL AS missed")
        .withColumn("pk", F.expr(KEY_VALUE))
    )
    cells = to_cells(routed.filter("pk IS NOT NULL"), *ARRIVAL_ORDER, "missed")
    return (
        latest(cells, CELL_KEY_COLUMNS, ARRIVAL_ORDER)
        .filter("missed")
        .selectExpr(
            *CELL_KEY_COLUMNS, "val", "arrived_at AS written_at", *ARRIVAL_ORDER
        )
    )


def rule_onboard_backfill(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Write a backfill, partitioned by sink, of the changes dropped before their table had a usable rule.

    The backfill keeps the original timestamps and positions, so merging it cannot overwrite newer values.
    """
    inputs = Inputs(spark, data)
    backfill = find_missed_cells(
        inputs.read("change_feed"), inputs.read("rule_changes")
    )
    published = publish(
        backfill,
        output or new_workspace_dir(spark, "rule_onboard_backfill"),
        folder_by="sink_table",
    )
    return published.select(*CELL_KEY_COLUMNS, "val", *POSITION_COLUMNS)
