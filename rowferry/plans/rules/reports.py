"""Validation and change history reports for routing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.envelopes import prefilter_by_tables, parse_headers
from rowferry.operators.records import deduplicate_records
from rowferry.operators.routing import with_rule
from rowferry.operators.rules import (
    validate_rules,
    get_final_rules,
    build_rule_versions,
    snapshot_rules,
)
from rowferry.sources.inputs import Inputs, Locations


def _count_envelopes_by(
    feed: DataFrame, rules: DataFrame, group_column: str
) -> DataFrame:
    """Count the envelopes that match a rule, grouped by `group_column`."""
    envelopes = parse_headers(prefilter_by_tables(feed, rules)).filter("is_envelope")
    matched = with_rule(envelopes, rules, [f"{group_column} AS label"], "inner")
    return (
        deduplicate_records(matched, "label")
        .groupBy(F.col("label").alias(group_column))
        .agg(F.count("*").alias("envelopes"))
    )


def rule_validate(spark: SparkSession, data: Locations) -> DataFrame:
    """Validate every rule in the snapshot and report the envelope count of its source table.

    The verdict is ``ok``, ``no_source``, ``superseded`` (by a later rule) or a validation error: ``bad_sink``,
    ``no_columns``, ``empty_name``, ``repeated_name`` or ``key_not_listed``.
    """
    inputs = Inputs(spark, data)
    route_rules = inputs.read("route_rules")
    verdict_sql = """
        CASE WHEN source_table IS NULL THEN 'no_source'
             WHEN rule_no < max(rule_no) OVER (PARTITION BY source_table) THEN 'superseded'
             ELSE coalesce(flaw, 'ok') END AS verdict
    """
    envelope_counts = _count_envelopes_by(
        inputs.read("change_feed"), snapshot_rules(route_rules), "source_table"
    )
    return (
        validate_rules(route_rules)
        .join(envelope_counts, "source_table", "left")
        .selectExpr(
            "rule_no",
            "source_table",
            verdict_sql,
            "coalesce(envelopes, 0) AS envelopes",
        )
    )


def rule_history(spark: SparkSession, data: Locations) -> DataFrame:
    """List every rule version with its validity interval, what ended it and its matched envelope count."""
    inputs = Inputs(spark, data)
    versions = build_rule_versions(inputs.read("rule_changes"))
    return versions.join(
        _count_envelopes_by(inputs.read("change_feed"), versions, "seq"), "seq", "left"
    ).selectExpr(
        "seq",
        "op",
        "source_table",
        "sink_table",
        "sink_columns",
        "key_column",
        "valid_from",
        "valid_to",
        "ended_by",
        "coalesce(envelopes, 0) AS envelopes",
    )


def rule_fold_evict_renamed(spark: SparkSession, data: Locations) -> DataFrame:
    """Apply the rule changes to get the final rules, evicting the old name's rule when a source table is renamed."""
    rules = get_final_rules(
        Inputs(spark, data).read("rule_changes"), evict_renamed=True
    )
    return rules.selectExpr(
        "source_table",
        "sink_table",
        "sink_columns",
        "key_column",
        "coalesce(sink_extend, '') AS sink_extend",
        "seq",
    )
