"""Test the side outputs of streaming jobs and their state between micro-batches."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.store import DimensionStore
from rowferry.sources.inputs import Inputs
from rowferry.streaming.changelogs import (
    ChangelogTable,
    OrderPaymentJoin,
    OrderTotals,
    changelog_materialize_stream,
    changelog_totals_stream,
)
from rowferry.streaming.consumers import (
    ConsumerGroupReader,
    change_table_resume,
    route_stream,
)
from rowferry.streaming.counters import BodyDeduplication
from rowferry.streaming.enrichment import OrderLineEnrichment, order_line_enrich_stream
from rowferry.streaming.publishing import (
    DimensionPublisher,
    change_select_stream,
    changelog_publish_stream,
)
from rowferry.streaming.rule_state import RuleTable, rule_sync_stream
from tests.builders import (
    at,
    envelope,
    create_df,
    keyed_record,
    rule_rows,
    put,
    record,
    rule,
)
from tests.comparing import collect_sorted, corrupt_files

SKU_RULE = rule("sku", "dim_sku", "id,title,price")


def sku_rules(spark):
    return snapshot_rules(create_df(spark, "route_rules", rule_rows(SKU_RULE)))


def collect_states_per_batch(spark, job, records) -> list[list[tuple]]:
    states = []
    for batch_id, row in enumerate(records):
        job.apply(create_df(spark, "keyed_changelog", [row]), f"q/{batch_id}")
        states.append(collect_sorted(job.read()))
    return states


def corrupt_files_without_key(table_dir: str, column: str, key: str) -> None:
    files = list(Path(table_dir).rglob("*.parquet"))
    files_without_key = [
        file
        for file in files
        if key not in pq.ParquetFile(file).read()[column].to_pylist()
    ]
    assert len(files_without_key) > 0.9 * len(files)
    corrupt_files(files_without_key)


def test_malformed_rule_changes_are_quarantined(spark, folder, output):
    # The truncated JSON body is synthetic test data.
    folder.add(
        "rule_changes",
        [put(1, 0, SKU_RULE), put(2, 0, None), (3, at(0), '{"op"'), (4, at(0), None)]
        * 2,
    )
    assert collect_sorted(rule_sync_stream(spark, folder.path, output), "seq") == [(1,)]
    assert collect_sorted(RuleTable(spark, output).quarantine.read(), "seq") == [
        (2,),
        (3,),
    ]


def test_null_key_changelog_records_are_quarantined(spark, folder, output):
    folder.add(
        "keyed_changelog",
        [
            keyed_record("a", 1, None, "x"),
            keyed_record("b", 1, None, "y"),
            keyed_record("b", 2, "k", "z"),
        ]
        * 2,
    )
    changelog_materialize_stream(spark, folder.path, output)
    table = ChangelogTable(spark, output)
    assert collect_sorted(table.quarantine.read(), "msg_value") == [("x",), ("y",)]
    assert collect_sorted(table.read("b"), "msg_value") == [("z",)]


def test_projected_payloads_are_partitioned_by_sink(spark, folder, output):
    folder.add(
        "rule_changes",
        [put(1, 0, SKU_RULE), put(2, 0, rule("brand", "dim_brand", "id"))],
    )
    data = {"id": 1, "title": "t", "unlisted": "x"}
    folder.add(
        "change_feed",
        [record(1, envelope("sku", data)), record(2, envelope("brand", data))],
    )
    route_stream(spark, folder.path, output)
    payloads = {
        path.name: spark.read.parquet(str(path)).first().payload
        for path in Path(output).glob("routed/part=*")
    }
    assert payloads == {
        "part=dim_sku": {"id": "1", "title": "t"},
        "part=dim_brand": {"id": "1"},
    }


def test_resume_uses_offset_commits_only_on_first_start_and_advances_past_null_bodies(
    spark, folder, output
):
    folder.add(
        "offset_commits",
        [(1, "dim_loader", 0, 9, at(0)), (2, "dim_loader", 0, 2, at(0))],
    )
    folder.add(
        "change_feed",
        [record(1, "read before"), record(2, "a"), record(0, "b", shard=1)],
    )
    change_table_resume(spark, folder.path, output)
    folder.add("offset_commits", [(3, "dim_loader", 0, 100, at(9))])
    folder.add(
        "change_feed",
        [record(1, "read before"), record(2, "a"), record(3, "c"), record(4, None)],
    )

    assert collect_sorted(
        change_table_resume(spark, folder.path, output), "shard", "log_offset"
    ) == [(0, 2), (0, 3), (1, 0)]
    assert collect_sorted(
        ConsumerGroupReader(spark, output, list, "dim_loader").positions.read()
    ) == [(0, 5), (1, 1)]


def test_order_totals_are_correct_after_each_batch(spark, output):
    records = [
        keyed_record("order_state", 1, "k", '{"status":"new","amount":"1.50"}'),
        keyed_record("order_state", 3, "k", '{"status":"paid","amount":"n/a"}'),
        keyed_record("order_state", 4, "k", None),
        keyed_record("order_state", 2, "k", '{"status":"too late","amount":"9"}'),
    ]
    states = collect_states_per_batch(spark, OrderTotals(spark, output), records)
    assert states == [[("new", 1, Decimal("1.50"), 0)], [("paid", 1, 0, 1)], [], []]


def test_order_payment_join_is_correct_after_each_batch(spark, output):
    records = [
        keyed_record("order_payment", 1, "k", '{"method":"card","amount":"2"}'),
        keyed_record("order_state", 2, "k", '{"status":"paid","amount":"3"}'),
        keyed_record("order_payment", 3, "k", None),
        keyed_record("order_state", 4, "k", None),
    ]
    states = collect_states_per_batch(spark, OrderPaymentJoin(spark, output), records)
    assert states == [
        [],
        [("k", "paid", "3", True, "card", "2")],
        [("k", "paid", "3", False, None, None)],
        [],
    ]


def test_publishes_full_rows_only_on_change(spark, output):
    publisher = DimensionPublisher(spark, output, sku_rules(spark))
    changes = [
        ({"title": "木"}, "insert"),
        ({"title": "木"}, "update"),
        ({"price": "5"}, "update"),
        ({}, "delete"),
    ]
    for batch_id, (data, op) in enumerate(changes):
        batch_df = create_df(
            spark,
            "change_feed",
            [record(batch_id, envelope("sku", {"id": 1} | data, op))],
        )
        publisher.apply(batch_df, f"q/{batch_id}")
    assert collect_sorted(
        publisher.topics.read(only="dim_sku"), "sequence", "msg_key", "msg_value"
    ) == [
        (0, '{"pk":"1"}', '{"id":"1","title":"木"}'),
        (2, '{"pk":"1"}', '{"id":"1","price":"5","title":"木"}'),
        (3, '{"pk":"1"}', None),
    ]


def test_body_deduplication_keeps_earliest_arrival(spark, output):
    deduplication = BodyDeduplication(spark, output)
    deduplication.apply(
        create_df(spark, "change_feed", [record(5, "a"), record(6, "a ")]), "q/0"
    )
    deduplication.apply(
        create_df(spark, "change_feed", [record(5, "a"), record(2, "a")]), "q/1"
    )
    stored_rows = collect_sorted(
        deduplication.distinct_bodies.read(),
        "body",
        "log_offset",
        "records",
        "deliveries",
    )
    assert stored_rows == [("a", 2, 2, 3), ("a ", 6, 1, 1)]


def test_enrichment_uses_current_dimension_state_for_each_batch(spark, output):
    store = DimensionStore(spark, output)
    enrichment = OrderLineEnrichment(spark, output, store)
    for i in range(3):
        order_line = record(i, envelope("order_line", {"id": i, "sku_id": 1}, "insert"))
        enrichment.apply(create_df(spark, "change_feed", [order_line]), f"q/{i}")
        price_update_df = create_df(
            spark,
            "change_feed",
            [record(i, envelope("sku", {"id": 1, "price": i}), shard=1)],
        )
        store.upsert(writes(price_update_df, sku_rules(spark)))
    assert collect_sorted(enrichment.lines.read(), "line_id", "sku_price") == [
        ("0", None),
        ("1", "0"),
        ("2", "1"),
    ]


def test_starting_offset_filter_is_pushed_down(spark, folder, output, capsys):
    folder.add("change_feed", [record(1, "body")])
    writer = (
        Inputs(spark, folder.path)
        .stream("change_feed", {0: 5, 3: 7})
        .writeStream.trigger(availableNow=True)
    )
    query = writer.start(format="noop", checkpointLocation=output)
    query.awaitTermination()
    query.explain()
    assert (
        "PushedFilters: [Or(Not(In(shard, [0,3])),Or(And(EqualTo(shard,0),GreaterThanOr"
        in capsys.readouterr().out
    )


def test_publishing_one_key_reads_only_its_partition(spark, folder, output):
    folder.add("route_rules", rule_rows(SKU_RULE))
    folder.add(
        "change_feed",
        [record(n, envelope("sku", {"id": n, "title": "t"})) for n in range(200)],
    )
    changelog_publish_stream(spark, folder.path, output)
    corrupt_files_without_key(f"{output}/rows", "pk", "7")
    folder.add("change_feed", [record(200, envelope("sku", {"id": 7, "price": "5"}))])
    messages = dict(
        collect_sorted(
            changelog_publish_stream(spark, folder.path, output), "msg_key", "msg_value"
        )
    )
    assert messages['{"pk":"7"}'] == '{"id":"7","price":"5","title":"t"}'


def test_aggregating_one_key_reads_only_its_partition(spark, folder, output):
    folder.add(
        "keyed_changelog",
        [
            keyed_record("order_state", n, str(n), '{"status":"new"}')
            for n in range(200)
        ],
    )
    changelog_totals_stream(spark, folder.path, output)
    corrupt_files_without_key(f"{output}/last_records", "msg_key", "7")
    folder.add(
        "keyed_changelog", [keyed_record("order_state", 200, "7", '{"status":"paid"}')]
    )
    totals_df = changelog_totals_stream(spark, folder.path, output)
    assert collect_sorted(totals_df, "status", "n_orders") == [
        ("new", 199),
        ("paid", 1),
    ]


def test_enrichment_skips_processed_input_and_unrelated_partitions(
    spark, folder, output
):
    folder.add("route_rules", rule_rows(SKU_RULE))
    folder.add(
        "change_feed",
        [record(n, envelope("sku", {"id": n, "title": "t"})) for n in range(200)],
    )
    order_line_enrich_stream(spark, folder.path, output)
    corrupt_files(Path(folder.path).glob("change_feed.parquet/*.parquet"))
    corrupt_files_without_key(f"{output}/dimensions", "pk", "7")
    order_line = envelope("order_line", {"id": 1, "sku_id": 7}, "insert")
    price_update = envelope("sku", {"id": 7, "price": "5"})
    folder.add("change_feed", [record(200, order_line), record(201, price_update)])
    assert collect_sorted(
        order_line_enrich_stream(spark, folder.path, output), "sku_title", "sku_price"
    ) == [("t", "5")]


def test_change_select_preserves_omitted_columns_and_emits_tombstone_on_key_change(
    spark, folder
):
    changes = [
        envelope(
            "order_head",
            {"id": 1, "member_id": 8, "status": "new", "total": "9.50"},
            "insert",
        ),
        envelope("order_head", {"id": 2, "status": "new"}, "insert"),
        envelope(
            "order_head",
            {"id": 1, "member_id": None, "status": "paid"},
            old={"status": "new"},
        ),
        envelope("order_head", {"id": 3, "status": "moved"}, old={"id": 2}),
    ]
    for offsets in ((0, 3), (2, 1)):
        folder.add(
            "change_feed", [record(offset, changes[offset]) for offset in offsets]
        )
    assert collect_sorted(
        change_select_stream(spark, folder.file_by_file()), "msg_key", "msg_value"
    ) == [
        (
            '{"order_id":"1"}',
            '{"order_id":"1","member_id":null,"status":"paid","amount":"9.50"}',
        ),
        ('{"order_id":"2"}', None),
        (
            '{"order_id":"3"}',
            '{"order_id":"3","member_id":null,"status":"moved","amount":null}',
        ),
    ]
