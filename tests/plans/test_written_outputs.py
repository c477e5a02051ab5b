"""Tests for the outputs that report jobs write in addition to returning a DataFrame."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from rowferry.plans.changelogs.topics import changelog_compact
from rowferry.plans.dimensions.history import dim_history
from rowferry.plans.dimensions.shop import dim_sku_wide
from rowferry.plans.ingest.changes import update_column_diffs
from rowferry.plans.routing.outputs import upsert_statements
from rowferry.plans.rules.replays import rule_onboard_backfill
from rowferry.plans.rules.sink_tables import sink_provision
from rowferry.sinks.snapshots import read_published
from rowferry.sinks.store import DimensionStore
from rowferry.streaming.dimension_sync import dim_sync_stream
from tests.builders import envelope, rule_rows, put, record, rule, setting
from tests.comparing import collect_sorted


@pytest.mark.parametrize(
    "job, pattern",
    [
        (dim_history, "part=dim_sku/*.parquet"),
        (changelog_compact, "part=order_state/*.parquet"),
        (dim_sku_wide, "*.parquet"),
        (update_column_diffs, "*.parquet"),
    ],
)
def test_published_output_matches_returned_result(
    spark, sample_dir, output, job, pattern
):
    result = collect_sorted(job(spark, sample_dir, output))
    assert collect_sorted(read_published(spark, output)) == result
    assert list(Path(output).glob(f"load=*/{pattern}"))


def test_hot_key_statements_span_multiple_files_in_arrival_order(spark, folder, output):
    feed = [
        record(offset, envelope("sku", {"id": 1, "n": -offset}), second=-offset)
        for offset in range(500)
    ]
    Random(1).shuffle(feed)
    folder.add("change_feed", feed)
    folder.add("route_rules", rule_rows(rule("sku", "dim_sku", "id,n")))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        upsert_statements(spark, folder.path, output, namespace="dims")
    files = sorted(Path(output).glob("load=*/part=dim_sku/*.parquet"))
    assert len(files) > 1
    assert [
        statement
        for file in files
        for statement in pq.read_table(file)["statement"].to_pylist()
    ] == [f"upsert into dims.dim_sku(id,n) values('1','{n}')" for n in range(-499, 1)]


def test_provisioning_creates_missing_tables_once_and_reports_rejected_rules(
    spark, folder, output
):
    folder.add("sink_catalog", [("dim_old", "id", 1, True)])
    rules = [
        rule("a", "dim_old", "id,x"),
        rule("b", "dim_new", "name,code", "code", " X = 1"),
        rule("c", "a;b", "id"),
    ]
    folder.add(
        "rule_changes", [put(seq, 0, fields) for seq, fields in enumerate(rules)]
    )
    catalog = DimensionStore(spark, output).catalog

    columns = collect_sorted(
        sink_provision(spark, folder.path, output, namespace="provisioned")
    )

    assert collect_sorted(
        spark.sql("SHOW TABLES IN provisioned").filter("NOT isTemporary"), "tableName"
    ) == [("dim_new",)]
    assert spark.table("provisioned.dim_new").dtypes == [
        (name, "string") for name in ("name", "code", "_bucket")
    ]
    assert collect_sorted(
        catalog.read().filter("is_key AND created_seq = 1"), "col", "sink_extend"
    ) == [("code", " X = 1")]
    assert collect_sorted(
        read_published(spark, f"{output}/refused_rules"), "seq", "flaw"
    ) == [(2, "bad_sink")]
    assert (
        collect_sorted(
            sink_provision(spark, folder.path, output, namespace="provisioned")
        )
        == columns
    )
    assert catalog.log.current().added == []


def test_backfill_patch_adds_cells_missed_by_streaming_job(spark, folder, output):
    folder.add("rule_changes", [put(1, 5, rule("sku", "dim_sku", "id,title,price"))])
    early_payload = {"id": 1, "title": "missed", "price": "missed"}
    late_payload = {"id": 1, "price": "live"}
    folder.add(
        "change_feed",
        [
            record(1, envelope("sku", early_payload)),
            record(9, envelope("sku", late_payload)),
        ],
    )
    dim_sync_stream(spark, folder.path, output)
    for _ in range(2):
        rule_onboard_backfill(spark, folder.path, f"{output}/patch")
    patch_df = read_published(spark, f"{output}/patch")
    store = DimensionStore(spark, output)
    assert collect_sorted(patch_df, "col") == [("title",)]
    store.versions.merge(patch_df)
    assert collect_sorted(store.table("dim_sku"), "title", "price") == [
        ("missed", "live")
    ]
