"""Reconciliation reports for routed and dropped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import loose_name
from rowferry.functions.times import utc_day
from rowferry.operators.envelopes import parse_bodies, parse_headers
from rowferry.operators.joins import lookup
from rowferry.operators.records import deduplicate_records
from rowferry.operators.routing import KEY_VALUE, with_rule
from rowferry.operators.rules import snapshot_rules, usable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import POSITION_COLUMNS

_OUTCOME_SQL = f"""
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT is_envelope THEN 'not_envelope'
         WHEN key_column IS NULL THEN 'no_rule'
         WHEN flaw IS NOT NULL THEN 'unusable_rule'
         WHEN {KEY_VALUE} IS NULL THEN 'no_pk'
         ELSE 'written' END
"""


def count_outcomes(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rows and bytes per day, outcome and sink. Deliveries after a record's first count as ``redelivered``."""
    joined = with_rule(parse_bodies(feed), rules, ["sink_table", "key_column", "flaw"])
    classified = joined.withColumns(
        {"arrival_day": utc_day(F.col("arrived_at")), "outcome": F.expr(_OUTCOME_SQL)}
    ).selectExpr(
        *POSITION_COLUMNS,
        "arrival_day",
        "outcome",
        "if(outcome IN ('no_pk', 'written'), sink_table, '') AS sink_table",
        "coalesce(octet_length(body), 0) AS size",
        "deliveries",
    )
    records = classified.groupBy(*classified.drop("deliveries").columns).agg(
        F.sum("deliveries").alias("deliveries")
    )
    outcome_counts = records.selectExpr(
        "arrival_day",
        "size",
        "stack(2, outcome, sink_table, 1L, 'redelivered', '', deliveries - 1) AS (outcome, sink_table, n_rows)",
    )
    return (
        outcome_counts.filter("n_rows > 0")
        .groupBy("arrival_day", "outcome", "sink_table")
        .agg(
            F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_rows * size) AS body_bytes")
        )
    )


def route_counts(spark: SparkSession, data: Locations) -> DataFrame:
    """Count feed rows per day and sink by outcome: written, dropped (with the reason) or redelivered.

    Every row has exactly one outcome, so the counts add up to the feed's row count.
    """
    inputs = Inputs(spark, data)
    return count_outcomes(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )


def find_unmatched_tables(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return traffic per source table with no usable rule, and any routed name differing only in case or padding."""
    joined = with_rule(
        parse_headers(feed).filter("is_envelope"), rules, ["key_column", "flaw"]
    )
    reason = F.expr("nvl2(flaw, 'unusable_rule', 'no_rule') AS reason")
    unmatched = joined.filter("key_column IS NULL OR flaw IS NOT NULL")
    dropped = deduplicate_records(unmatched, "arrived_at", "source_table", reason)
    table_stats = dropped.groupBy("source_table", "reason").agg(
        F.count("*").alias("envelopes"),
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
    )
    normalized_name = loose_name(F.col("source_table")).alias("loose")
    routed_names = (
        usable(rules)
        .groupBy(normalized_name)
        .agg(F.min("source_table").alias("near_match"))
    )
    return lookup(
        table_stats.select("*", normalized_name),
        routed_names,
        ["loose"],
        ["source_table"],
    ).drop("loose")


def route_unmatched(spark: SparkSession, data: Locations) -> DataFrame:
    """Report unrouted source tables, their dropped envelope counts and possible misspellings of their names."""
    inputs = Inputs(spark, data)
    return find_unmatched_tables(
        inputs.read("change_feed"), snapshot_rules(inputs.read("route_rules"))
    )
