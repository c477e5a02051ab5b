"""Small test cases with hand-computed results. Every record is duplicated, and the feed is written in reverse order."""

import pytest

from rowferry.plans.audits.payloads import (
    change_chain_breaks,
    payload_schema_drift,
    payload_type_inference,
)
from rowferry.plans.audits.resends import bootstrap_reconcile, bootstrap_runs
from rowferry.plans.audits.upserts import (
    stale_overwrites,
    store_net_changes,
    upsert_null_vs_absent,
)
from rowferry.plans.dimensions.links import dim_orphan_references
from rowferry.plans.dimensions.shop import order_line_enrich_as_of
from rowferry.plans.loads.backfill import dim_sync_batch
from rowferry.plans.monitoring.offsets import consumer_lag
from rowferry.plans.monitoring.volume import feed_silences
from rowferry.plans.routing.accounting import route_counts, route_unmatched
from rowferry.plans.routing.outputs import route_project, upsert_statements
from rowferry.plans.rules.replays import rule_change_impact
from rowferry.plans.rules.sink_tables import sink_migrations, sink_schema_rejects
from rowferry.streaming.dimension_sync import dim_sync_stream
from tests.builders import (
    HOUR,
    at,
    envelope,
    nothing_is_small,
    rule_rows,
    put,
    record,
    removal,
    rule,
)
from tests.comparing import collect_sorted

SKU_RULE = rule("sku", "dim_sku", "id,title,price,brand_id")


@pytest.fixture
def shop(folder):
    """Return a factory that writes the feed, stored cells and rules. Bodies get offsets and arrival seconds 0, 1, ..."""

    def write_inputs(*bodies, stored=(), rules=(SKU_RULE,)):
        folder.add(
            "change_feed",
            [record(offset, body) for offset, body in enumerate(bodies)][::-1] * 2,
        )
        folder.add("dim_store", [(*cell, at(HOUR)) for cell in stored])
        folder.add("route_rules", rule_rows(*rules))
        return folder.path

    return write_inputs


def sku(pk, change_type="update", ts=None, old=None, **values):
    return envelope("sku", {"id": pk} | values, change_type, ts=ts, old=old)


def test_order_line_enrichment_uses_point_in_time_values(spark, shop):
    def order_line(line_id, sku_id=1, change_type="insert"):
        return envelope(
            "order_line", {"id": line_id, "sku_id": sku_id, "member_id": 3}, change_type
        )

    bodies = [
        order_line(1),
        sku(1, price=""),
        envelope("brand", {"id": 2, "name": "new"}),
        order_line(2),
        sku(1, price="7"),
    ]
    stored = [("dim_sku", "1", "price", "5"), ("dim_sku", "1", "brand_id", "2")]
    stored += [("dim_brand", "2", "name", "old"), ("dim_member", "3", "level", "gold")]
    rules = [SKU_RULE, rule("brand", "dim_brand", "id,name")]
    input_dir = shop(
        *bodies,
        order_line(3, sku_id="01"),
        order_line(4, change_type="update"),
        stored=stored,
        rules=rules,
    )
    assert collect_sorted(order_line_enrich_as_of(spark, input_dir)) == [
        (0, 0, "1", "1", "5", "old", "gold"),
        (0, 3, "2", "1", None, "new", "gold"),
        (0, 5, "3", "01", None, None, "gold"),
    ]


def test_bootstrap_run_ends_at_next_marker(spark, shop):
    event_types = [
        "insert",
        "start",
        "insert",
        "start",
        "insert",
        "insert",
        "complete",
        "insert",
        "start",
    ]
    bodies = [
        envelope("sku", {}, f"bootstrap-{event_type}") for event_type in event_types
    ]
    assert collect_sorted(
        bootstrap_runs(
            spark,
            shop(*bodies, envelope("sku", {}, "bootstrap-complete", database=None)),
        )
    ) == [
        (0, 1, "shop", "sku", at(1), "restarted", at(3), 1),
        (0, 3, "shop", "sku", at(3), "complete", at(6), 2),
        (0, 8, "shop", "sku", at(8), "open", None, 0),
    ]


def test_bootstrap_row_is_reconciled_with_preceding_store_state(spark, shop):
    bodies = [sku(1, price="6"), sku(1, "bootstrap-insert", price="6", title="")]
    bodies.append(sku(2, "bootstrap-insert", price=None))
    stored = [
        ("dim_sku", "1", name, "stored") for name in ("title", "price", "brand_id")
    ]
    assert collect_sorted(bootstrap_reconcile(spark, shop(*bodies, stored=stored))) == [
        (0, 1, "dim_sku", "1", "title", "stored", None, True),
        (0, 2, "dim_sku", "2", "id", None, "2", False),
    ]


def test_reports_chain_break_when_before_image_differs_from_previous_value(spark, shop):
    input_dir = shop(
        sku(1, "insert", title="a", price=None),
        sku(1, title="b", old={"title": "a", "never_sent": 1}),
        sku(1, price="9", old={"price": "", "title": "b"}),
        sku(1, old={"id": 0, "title": "moved"}),
        envelope("sku", {"id": 1}, database="outlet", old={"title": "elsewhere"}),
    )
    assert collect_sorted(change_chain_breaks(spark, input_dir)) == [
        (0, 2, "shop", "sku", "1", "price", "", None)
    ]


def test_out_of_order_change_is_stale_overwrite_only_if_value_differs(
    spark, shop, folder
):
    input_dir = shop(
        sku(1, ts=50, title="new", price="5"),
        sku(2, ts=50, title="new"),
        sku(2, title="timeless"),
    )
    folder.add(
        "change_feed", [record(9, sku(1, ts=20, title="old", price="5"), shard=1)]
    )
    assert collect_sorted(stale_overwrites(spark, input_dir)) == [
        ("dim_sku", "1", "title", "old", "new", 30, False)
    ]


def test_reverted_value_is_not_a_net_change(spark, shop):
    stored = [
        ("dim_sku", pk, name, value)
        for pk in "12"
        for name, value in (("id", pk), ("title", "a"))
    ]
    bodies = [
        sku(1, title="b"),
        sku(1, title="a", price=None),
        sku(2, title="", price="5"),
        sku(3),
    ]
    assert collect_sorted(store_net_changes(spark, shop(*bodies, stored=stored))) == [
        ("dim_sku", "1", 2, "", "unchanged"),
        ("dim_sku", "2", 1, "price,title", "updated"),
        ("dim_sku", "3", 1, "id", "inserted"),
    ]


def test_distinguishes_cleared_carried_forward_and_absent_values(spark, shop):
    input_dir = shop(
        sku(1, title="a"),
        sku(1),
        sku(2, title="a"),
        sku(2, title=""),
        sku(3),
        sku(4, title="a"),
    )
    assert collect_sorted(upsert_null_vs_absent(spark, input_dir)) == [
        ("dim_sku", "id", 4, 0, 0, 0),
        ("dim_sku", "title", 2, 1, 1, 1),
    ]


def test_consumer_lag_counts_records_from_latest_commit_even_after_rewind(
    spark, folder
):
    folder.add(
        "change_feed",
        [record(1, "a"), record(5, None), record(9, "b"), record(2, "c", shard=1)] * 2,
    )
    commits = [
        (1, "slow", 0, 9, at(0)),
        (2, "slow", 0, 3, at(0)),
        (3, "done", 0, 10, at(0)),
        (4, "done", 1, 2, at(0)),
    ]
    folder.add("offset_commits", commits)
    assert collect_sorted(consumer_lag(spark, folder.path)) == [
        ("done", 0, 10, 9, 0, None, 0),
        ("done", 1, 2, 2, 1, at(2), 0),
        ("slow", 0, 3, 9, 2, at(5), 1),
        ("slow", 1, None, 2, 1, at(2), 0),
    ]


def test_rule_change_impact_counts_gained_and_lost_cells(spark, shop, folder):
    bodies = [
        sku(1, title="a", stock=None),
        sku(None, stock=1),
        envelope("brand", {"id": 1}),
    ]
    changes = [
        put(1, 99, rule("sku", "dim_item", "id,stock")),
        put(2, 0, rule("brand", "b", "id")),
    ]
    folder.add("rule_changes", [*changes, removal(3, 1, "brand")])
    assert collect_sorted(
        rule_change_impact(
            spark, shop(*bodies, rules=[SKU_RULE, rule("brand", "dim_brand", "id")])
        )
    ) == [
        ("brand", "dim_brand", None, 1, 0, 0, 1),
        ("sku", "dim_sku", "dim_item", 1, 1, 1, 1),
    ]


def test_unmatched_tables_report_reason_and_optional_near_match(spark, shop):
    bodies = [
        envelope(table, {}) for table in (" SKU", "sku", "kiosk", " SKU", "Kiosk")
    ]
    assert collect_sorted(
        route_unmatched(
            spark, shop(*bodies, rules=[SKU_RULE, rule("kiosk", "dim_kiosk", "name")])
        )
    ) == [
        (" SKU", "no_rule", 2, at(0), at(3), "sku"),
        ("Kiosk", "no_rule", 1, at(4), at(4), None),
        ("kiosk", "unusable_rule", 1, at(2), at(2), None),
    ]


def test_orphan_references_are_checked_against_final_state(spark, shop):
    bodies = [
        sku(9, brand_id="07"),
        sku(10, brand_id="07"),
        sku(3, brand_id="7"),
        sku(4, brand_id=""),
    ]
    stored = [("dim_brand", "7", "name", None), ("dim_sku", "4", "brand_id", "gone")]
    stored.append(("dim_member", "1", "area_id", "7"))
    assert collect_sorted(
        dim_orphan_references(spark, shop(*bodies, stored=stored))
    ) == [
        ("dim_member", "area_id", "7", "dim_area", 1, "1"),
        ("dim_sku", "brand_id", "07", "dim_brand", 2, "10"),
    ]


def test_schema_drift_compares_payload_columns_with_rule_columns(spark, shop):
    input_dir = shop(
        sku(1, Title="a"),
        sku("", Title=None),
        envelope("log", {"n": 1}),
        rules=[rule("sku", "s", "id,title")],
    )
    assert collect_sorted(payload_schema_drift(spark, input_dir)) == [
        ("log", "n", "unrouted", 1, 0, at(2), at(2)),
        ("sku", "Title", "dropped", 2, 1, at(0), at(1)),
        ("sku", "id", "kept", 2, 1, at(0), at(1)),
        ("sku", "title", "never_seen", 0, 0, None, None),
    ]


def test_inferred_type_must_match_95_percent_of_values(spark, shop):
    typical_bodies = [
        sku(n, title="2024-02-29", price="1.50" if n else "2", brand_id="")
        for n in range(18)
    ]
    input_dir = shop(
        *typical_bodies, sku("007", title="2023-02-29"), sku(-1, title="木" * 11)
    )
    assert collect_sorted(payload_type_inference(spark, input_dir)) == [
        ("dim_sku", "brand_id", 0, "string", 0, None),
        ("dim_sku", "id", 20, "bigint", 1, 3),
        ("dim_sku", "price", 18, "decimal", 0, 4),
        ("dim_sku", "title", 20, "string", 0, 11),
    ]


def test_reports_schema_rejects_and_generates_migrations(spark, shop, folder):
    folder.add(
        "sink_catalog", [("dim_sku", "id", 1, True), ("dim_sku", "Title", 2, False)]
    )
    bodies = [
        sku(2),
        sku(1, title=None),
        sku(1, title="a"),
        sku(None, price="5"),
        envelope("brand", {"id": 1}),
    ]
    input_dir = shop(
        *bodies, rules=[SKU_RULE, rule("brand", "dim_brand", "id,name", extend=" X=1")]
    )
    assert collect_sorted(sink_schema_rejects(spark, input_dir)) == [
        ("dim_brand", "id", "no_table", 1, 1, at(4)),
        ("dim_sku", "title", "no_column", 2, 1, at(1)),
    ]
    assert collect_sorted(sink_migrations(spark, input_dir, namespace="dims")) == [
        (
            "dim_brand",
            "create table if not exists dims.dim_brand(id varchar primary key,name varchar) X=1",
            1,
            at(4),
        ),
        (
            "dim_sku",
            "alter table dims.dim_sku add if not exists title varchar",
            2,
            at(1),
        ),
    ]


def test_detects_shard_gaps_before_between_and_after_records(spark, folder):
    arrivals_by_shard = {0: [0, 1800, 3601, 5400], 1: [0, 10], 2: [3000, 4000]}
    folder.add(
        "change_feed",
        [
            record(n, None, n, shard)
            for shard, arrivals in arrivals_by_shard.items()
            for n in arrivals
        ],
    )
    assert collect_sorted(feed_silences(spark, folder.path)) == [
        (0, at(1800), at(3601), False, 1801),
        (1, at(10), at(5400), True, 5390),
        (2, at(0), at(3000), False, 3000),
    ]


def test_nonstandard_json_is_routed_consistently_across_jobs_and_query_plans(
    spark, shop
):
    # These ambiguous bodies are synthetic test data.
    duplicate_key_bodies = [
        '{"table":"x","table":"sku","data":{"id":1}}',
        '{"table":"sku","table":"x","data":{"id":2}}',
    ]
    input_dir = shop(
        *duplicate_key_bodies,
        "{'table':'sku','data':{'id':3}}",
        """{"table":"x",'table':'sku',"data":{"id":4}}""",
    )
    routed_rows = collect_sorted(route_project(spark, input_dir))
    assert routed_rows == [(0, 0, "dim_sku", "id", "1")]
    assert collect_sorted(
        route_counts(spark, input_dir).filter("outcome = 'written'"), "n_rows"
    ) == [(1,)]
    with nothing_is_small(spark):
        assert collect_sorted(route_project(spark, input_dir)) == routed_rows


def test_numeric_literals_are_stored_and_rendered_verbatim(spark, shop, folder):
    numbers = ["12345678901234567.89", "8197.00", "12345678.5"]
    input_dir = shop(
        '{"table":"sku","data":{"id":%s,"price":%s,"title":%s}}' % tuple(numbers)
    )
    folder.add("rule_changes", [put(1, 0, SKU_RULE)])
    for job in (dim_sync_stream, dim_sync_batch):
        assert [
            value for _, value in collect_sorted(job(spark, input_dir), "col", "val")
        ] == numbers
    assert all(
        f"'{number}'" in upsert_statements(spark, input_dir).first().statement
        for number in numbers
    )
