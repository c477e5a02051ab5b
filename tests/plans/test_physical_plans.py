"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from rowferry.operators.cells import stamp_writes, winning_cells
from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.plans.audits import payloads, upserts
from rowferry.plans.changelogs import topics
from rowferry.plans.ingest import changes
from rowferry.plans.monitoring import offsets, traffic, volume
from rowferry.plans.routing import accounting, outputs
from rowferry.plans.rules import replays, reports
from rowferry.sources.inputs import Inputs
from rowferry.workspace import materialize
from tests.comparing import get_query_plan


@pytest.mark.parametrize(
    "job",
    [
        outputs.route_project,
        accounting.route_counts,
        accounting.route_unmatched,
        changes.change_table_view,
        reports.rule_history,
        replays.rule_change_impact,
        payloads.payload_schema_drift,
        payloads.change_chain_breaks,
        upserts.store_net_changes,
        upserts.upsert_skip_unchanged,
        traffic.feed_delay_quantiles,
    ],
)
def test_plan_parses_feed_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, job
):
    plan = get_query_plan(job(spark, sample_dir))
    assert plan.count("from_json(StructField(database") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        offsets.feed_offset_audit,
        offsets.consumer_lag,
        volume.feed_silences,
        upserts.key_shard_moves,
    ],
)
def test_metadata_only_jobs_prune_body_column(spark, sample_dir, job):
    assert "body" not in get_query_plan(job(spark, sample_dir))


def test_topic_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(topic,cart_state)" in get_query_plan(
        topics.changelog_typed_table(spark, sample_dir)
    )


def test_change_table_filters_are_pushed_below_deduplication(spark, sample_dir):
    changes.change_table_view(spark, sample_dir)
    query = "SELECT data FROM topic_db WHERE `table` = 'sku' AND arrived_at >= TIMESTAMP '2024-03-09'"
    plan = get_query_plan(spark.sql(query))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(arrived_at", plan)
    assert plan.rindex("= sku") < plan.index("partial_first")


def test_routing_has_no_shuffle_and_upsert_shuffles_once_after_partial_aggregation(
    spark, sample_dir
):
    inputs = Inputs(spark, sample_dir)
    routed_df = writes(
        inputs.read("change_feed"),
        materialize(snapshot_rules(inputs.read("route_rules"))),
    )
    assert "hashpartitioning" not in get_query_plan(routed_df)
    upsert_plan = get_query_plan(winning_cells(stamp_writes(routed_df)))
    assert re.findall("partial_max|hashpartitioning", upsert_plan) == [
        "partial_max",
        "hashpartitioning",
    ]
