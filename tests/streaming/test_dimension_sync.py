import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from rowferry.plans.rules.sink_tables import sink_provision
from rowferry.sinks.store import DimensionStore
from rowferry.sources.inputs import Inputs, build_parquet_sources
from rowferry.specs import load_sql_spec
from rowferry.streaming.consumers import route_stream
from rowferry.streaming.dimension_sync import (
    DimensionSync,
    dim_sync_evolving_schema,
    dim_sync_stream,
    quarantine_replay,
)
from rowferry.streaming.recovery import recovery_drill
from rowferry.streaming.rule_state import late_rule_changes
from rowferry.streaming.runner import StreamOptions, run_stream
from rowferry.streaming.takeover import dim_takeover_stream
from tests.builders import at, envelope, rule_rows, put, record, removal, rule
from tests.comparing import assert_matches_sql, collect_sorted


def test_running_stream_picks_up_rule_changes(spark, folder, output):
    folder.add("rule_changes", [put(1, 0, rule("sku", "dim_sku", "id"))])
    folder.add(
        "change_feed",
        [
            record(1, envelope("sku", {"id": 1})),
            record(2, envelope("brand", {"id": 1})),
        ],
    )
    inputs = Inputs(spark, folder.path)
    store = DimensionStore(spark, output)
    sync = DimensionSync(store, partial(inputs.read, "rule_changes"))

    def apply_batch_and_append_inputs(batch_df, token):
        sync.apply(batch_df, token)
        folder.add(
            "rule_changes",
            [removal(2, 5, "sku"), put(3, 5, rule("brand", "dim_brand", "id"))],
        )
        folder.add(
            "change_feed",
            [
                record(8, envelope("sku", {"id": 2})),
                record(9, envelope("brand", {"id": 2})),
            ],
        )

    options = StreamOptions(follow=True, interval_seconds=0.1, max_batches=2)
    run_stream(
        inputs.stream("change_feed"),
        apply_batch_and_append_inputs,
        options.under(output),
    )
    assert collect_sorted(store.cells(), "sink_table", "pk") == [
        ("dim_brand", "2"),
        ("dim_sku", "1"),
    ]


def test_new_rule_creates_sink_table_while_feed_is_idle(spark, folder, output):
    folder.add("change_feed", [record(1, envelope("sku", {"id": 1}))])
    dim_sync_stream(spark, folder.path, output)
    folder.add("rule_changes", [put(1, 5, rule("brand", "dim_brand", "id"))])
    dim_sync_stream(spark, folder.path, output)
    assert list(DimensionStore(spark, output).columns()) == ["dim_brand"]

    def wait_for_table(table_name):
        deadline = time.monotonic() + 60
        while not spark.catalog.tableExists(table_name) and time.monotonic() < deadline:
            time.sleep(0.1)
        return spark.catalog.tableExists(table_name)

    stop_on_first_batch = StreamOptions(
        follow=True, interval_seconds=0.1, max_batches=0
    )
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            dim_sync_stream,
            spark,
            folder.path,
            output,
            stop_on_first_batch,
            namespace="idle",
        )
        brand_table_exists = wait_for_table("idle.dim_brand")
        folder.add("rule_changes", [put(2, 6, rule("area", "dim_area", "id"))])
        area_table_exists = wait_for_table("idle.dim_area")
        folder.add("change_feed", [record(9, "{}")])
    stream_future.result()
    assert brand_table_exists and area_table_exists


@pytest.mark.parametrize("job", [dim_sync_stream, route_stream])
def test_late_arriving_rule_change_is_reported(spark, folder, output, caplog, job):
    folder.add("rule_changes", [put(1, 0, rule("sku", "dim_sku", "id"))])
    folder.add(
        "change_feed",
        [
            record(5, envelope("brand", {"id": 1})),
            record(7, envelope("sku", {"id": 1})),
        ],
    )
    job(spark, folder.path, output)
    assert "late_rule_changes" not in caplog.text
    folder.add(
        "rule_changes",
        [put(2, 3, rule("brand", "dim_brand", "id")), removal(3, 8, "sku")],
    )
    folder.add("change_feed", [record(9, envelope("brand", {"id": 2}))])
    job(spark, folder.path, output)
    assert "1 rule changes are dated before" in caplog.text
    assert collect_sorted(late_rule_changes(spark, output)) == [
        (2, "put", "brand", at(3), at(7))
    ]


def test_stream_writes_to_provisioned_tables_are_visible_in_sql(spark, folder, output):
    folder.add("rule_changes", [put(1, 0, rule("sku", "dim_sku", "id,title,price"))])
    sink_provision(spark, folder.path, output, namespace="filled")
    for offset, payload, expected in (
        (5, {"title": "new"}, ("new", None)),
        (1, {"title": "old", "price": 5}, ("new", "5")),
    ):
        folder.add(
            "change_feed", [record(offset, envelope("sku", {"id": 1} | payload))]
        )
        dim_sync_stream(spark, folder.path, output)
        assert collect_sorted(spark.sql("SELECT title, price FROM filled.dim_sku")) == [
            expected
        ]

    folder.add("rule_changes", [put(2, 6, rule("sku", "dim_sku", "id,stock"))])
    folder.add("change_feed", [record(7, envelope("sku", {"id": 1, "stock": 3}))])
    quarantine_replay(spark, folder.path, output)
    assert collect_sorted(spark.sql("SELECT title, stock FROM filled.dim_sku")) == [
        ("new", "3")
    ]


def test_takeover_preserves_existing_tables_and_resumes_from_committed_offsets(
    spark, folder, output
):
    folder.add(
        "sink_catalog", [("dim_sku", "id", 1, True), ("dim_sku", "title", 2, False)]
    )
    folder.add(
        "dim_store",
        [
            ("dim_sku", pk, col, "stored", at(99))
            for pk in "123"
            for col in ("title", "unlisted")
        ],
    )
    folder.add("offset_commits", [(1, "dim_loader", 0, 2, at(0))])
    rules = [
        put(1, 0, rule("sku", "dim_sku", "id,title,price")),
        put(2, 99, rule("brand", "dim_brand", "id")),
    ]
    folder.add("rule_changes", rules)
    payloads = [
        {"id": 1, "title": "consumed"},
        {"id": 2, "title": ""},
        {"id": 3, "title": "refused", "price": 1},
    ]
    folder.add(
        "change_feed",
        [record(payload["id"], envelope("sku", payload)) for payload in payloads],
    )
    cells_df = dim_takeover_stream(spark, folder.path, output, namespace="taken")
    assert collect_sorted(spark.sql("SELECT id, title FROM taken.dim_sku")) == [
        ("1", "stored"),
        ("2", None),
        ("3", "stored"),
    ]
    assert collect_sorted(cells_df.filter("sink_table != 'dim_sku'")) == [
        ("dim_brand", "", "", "")
    ]
    assert collect_sorted(
        DimensionStore(spark, output).quarantine.read(), "log_offset", "reason"
    ) == [(3, "unknown_column")]


def test_creates_tables_quarantines_invalid_records_and_recovers_on_replay(
    spark, folder, output, capsys
):
    changes = [
        put(1, 0, rule("idle", "dim_idle", "name,id")),
        put(2, 0, rule("sku", "dim_sku", "id,title")),
        put(3, 0, rule("sku", "dim_sku", "id,title,price")),
        put(4, 0, rule("article", "dim_sku", "id,title", "title")),
    ]
    # The truncated JSON body is synthetic test data.
    bodies = [
        envelope("sku", {"id": 1, "title": "refused", "price": "5"}),
        envelope("sku", {"id": 1, "title": "accepted"}),
        envelope("article", {"id": 1, "title": "other key"}),
        envelope("sku", {"title": "keyless"}),
        '{"table":',
        None,
    ]
    folder.add("rule_changes", changes)
    folder.add(
        "change_feed", [record(offset, body) for offset, body in enumerate(bodies)] * 2
    )
    store = DimensionStore(spark, output)

    dim_sync_stream(spark, folder.path, output, print_rows=5)
    assert "accepted" in capsys.readouterr().out
    assert store.table("dim_idle").dtypes == [
        ("_pk", "string"),
        ("name", "string"),
        ("id", "string"),
    ]
    assert collect_sorted(store.table("dim_sku")) == [("1", "1", "accepted")]
    reasons = {0: "unknown_column", 2: "wrong_key", 3: "no_pk", 4: "malformed"}
    quarantined_rows = collect_sorted(
        store.quarantine.read(), "log_offset", "reason", "body"
    )
    assert quarantined_rows == [
        (offset, reason, bodies[offset]) for offset, reason in reasons.items()
    ]

    assert collect_sorted(
        quarantine_replay(spark, folder.path, output), "col", "val"
    ) == [("price", "5")]
    assert collect_sorted(store.table("dim_sku")) == [("1", "1", "accepted", "5")]


def test_quarantine_replay_catches_up_stopped_stream_before_adding_columns(
    spark, awkward_dir, output
):
    dim_sync_stream(
        spark,
        build_parquet_sources(awkward_dir, files_per_batch=1),
        output,
        StreamOptions(max_batches=1),
    )
    assert_matches_sql(
        quarantine_replay(spark, awkward_dir, output),
        load_sql_spec(quarantine_replay),
        awkward_dir,
    )


def test_schema_evolution_adds_columns_and_preserves_existing_ones(
    spark, folder, output
):
    folder.add("dim_store", [("dim_sku", "1", "legacy", "kept", at(0))])
    folder.add(
        "rule_changes",
        [
            put(1, 0, rule("sku", "dim_sku", "id,a")),
            put(2, 5, rule("sku", "dim_sku", "b,id")),
        ],
    )
    folder.add(
        "change_feed",
        [record(n, envelope("sku", {"id": 1, "a": n, "b": n})) for n in (1, 9)],
    )
    dim_sync_evolving_schema(spark, folder.path, output)
    table_df = DimensionStore(spark, output).table("dim_sku")
    assert table_df.first().asDict() == {
        "_pk": "1",
        "id": "1",
        "a": "1",
        "b": "9",
        "legacy": "kept",
    }
    assert table_df.columns == ["_pk", "id", "a", "b", "legacy"]


def test_recovery_drill_counts_records_exactly_once_across_stop_and_crash(
    spark, folder, output, caplog
):
    folder.add("route_rules", rule_rows(rule("sku", "dim_sku", "id,title")))
    titled = envelope("sku", {"id": 1, "title": "a"})
    cleared = envelope("sku", {"id": 1, "title": ""})
    for batch in (
        [record(1, titled), record(4, cleared)],
        [record(1, titled), record(2, titled)],
        [record(2, titled)],
    ):
        folder.add("change_feed", batch)
    result_df = recovery_drill(
        spark, folder.file_by_file(), output, StreamOptions(restart_delay_seconds=0)
    )
    assert collect_sorted(result_df) == [("dim_sku", "1", 3, 1, 0, 4)]
    assert "restart 1 of 3" in caplog.text
    assert DimensionStore(spark, output).versions.log.next_version() == 3
