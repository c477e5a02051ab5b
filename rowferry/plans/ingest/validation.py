"""Two strategies for invalid records: quarantine them, or fail fast and reject the whole feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.envelopes import parse_bodies, parse_headers
from rowferry.operators.joins import lookup
from rowferry.operators.records import (
    rebalance_records,
    drop_redeliveries,
    deduplicate_records,
)
from rowferry.operators.routing import route_and_validate, with_rule
from rowferry.operators.rules import snapshot_rules, usable
from rowferry.sinks.quarantine import Quarantine
from rowferry.sinks.store import DimensionStore
from rowferry.sinks.tables import RecordTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import POSITION_COLUMNS, SCHEMAS
from rowferry.workspace import materialize, new_workspace_dir

_log = logging.getLogger(__name__)


class FatalRecordError(ValueError):
    """Raised when a strict load encounters an unreadable record."""


def envelope_quarantine(
    spark: SparkSession, data: Locations, output: str | None = None
) -> DataFrame:
    """Split the feed into valid envelopes and quarantined records, and return the latter with their reasons.

    Any record can be rejected as ``blank``, ``malformed``, ``no_table`` or ``no_data``. Envelopes for routed
    tables can also be rejected as ``empty_payload`` or ``no_pk``. Writes the ``passed`` and
    ``quarantine`` tables. Both appends are idempotent, so a rerun adds no rows.
    """
    inputs = Inputs(spark, data)
    output = output or new_workspace_dir(spark, "envelope_quarantine")
    feed = rebalance_records(inputs.read("change_feed"))
    rules = snapshot_rules(inputs.read("route_rules"))
    passed_table = RecordTable(spark, f"{output}/passed", SCHEMAS["change_feed"])
    quarantine = Quarantine(spark, f"{output}/quarantine")
    quarantine.append(
        route_and_validate(parse_bodies(feed), rules).filter("reason IS NOT NULL")
    )
    # Anti-joining the raw feed against the quarantine is cheaper than reparsing it or caching its bodies.
    records = drop_redeliveries(feed.filter("body IS NOT NULL"))
    passed_table.append(
        records.join(quarantine.read(), list(POSITION_COLUMNS), "left_anti")
    )
    return quarantine.read()


def build_fatal_record_report(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Report each shard's fatal record count and the offset at which a strict reader would stop.

    A record is fatal if its body is not a JSON object, or if it belongs to a routed table but has no payload.
    """
    routed = with_rule(
        parse_headers(feed).filter("body IS NOT NULL"), usable(rules), ["sink_table"]
    )
    fatal_records = deduplicate_records(
        routed.filter("NOT is_object OR (sink_table IS NOT NULL AND data IS NULL)")
    )
    fatal_stats = fatal_records.groupBy("shard").agg(
        F.count("*").alias("fatal_records"), F.min("log_offset").alias("stop")
    )
    return (
        lookup(deduplicate_records(feed), fatal_stats, ["shard"], POSITION_COLUMNS)
        .groupBy("shard")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("coalesce(max(fatal_records), 0) AS fatal_records"),
            F.expr("max(stop) AS first_fatal_offset"),
            F.expr("count_if(stop IS NULL OR log_offset < stop) AS records_before"),
        )
    )


def load_strict(
    feed: DataFrame, rules: DataFrame, store: DimensionStore, report: DataFrame
) -> None:
    """Load the whole feed, or raise before writing if `report` (from `build_fatal_record_report`) shows a fatal record."""
    failure = report.filter("fatal_records > 0").orderBy("shard").first()
    if failure:
        raise FatalRecordError(
            f"fatal record in shard {failure.shard} at offset {failure.first_fatal_offset}"
        )
    store.apply(route_and_validate(parse_bodies(feed), rules))


def feed_failfast_gate(
    spark: SparkSession, data: Locations, output: str | None = None, fail: bool = False
) -> DataFrame:
    """Load the feed only if it has no fatal records, and report where each shard's reader would stop.

    A rejected load commits nothing. It raises if `fail` is set; otherwise it logs a warning and returns the report.
    """
    inputs = Inputs(spark, data)
    feed = inputs.read("change_feed")
    rules = snapshot_rules(inputs.read("route_rules"))
    report = materialize(build_fatal_record_report(feed, rules))
    try:
        load_strict(
            feed,
            rules,
            DimensionStore(
                spark, output or new_workspace_dir(spark, "feed_failfast_gate")
            ),
            report,
        )
    except FatalRecordError as error:
        if fail:
            raise
        _log.warning("load refused: %s", error)
    return report
