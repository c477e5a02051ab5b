"""Test the Kafka and database integrations against in-process fakes that open no ports."""

import json
import sqlite3
from contextlib import closing

import pytest

from rowferry.sources.kafka import KafkaSource
from rowferry.streaming.consumers import change_table_resume
from rowferry.streaming.live import dim_sync_live
from rowferry.streaming.publishing import (
    change_select_stream,
    changelog_publish_stream,
    topic_relay_once,
)
from tests.builders import at, envelope, create_df, rule_rows, put, record, rule
from tests.comparing import collect_sorted
from tests.folder_broker import FolderBroker


@pytest.fixture
def broker(spark, tmp_path) -> FolderBroker:
    return FolderBroker(spark, tmp_path / "broker")


@pytest.fixture
def rules_url(spark, tmp_path) -> str:
    """Create an in-memory Derby database with a ``rules`` table and return its JDBC URL."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    create_df(
        spark, "route_rules", rule_rows(rule("sku", "dim_sku", "id,title,price"))
    ).write.jdbc(url, "rules")
    return url


def test_syncs_external_store_from_kafka_and_jdbc_rules(
    spark, broker, rules_url, output, tmp_path
):
    seq, arrived_at, body = put(0, 5, rule("brand", "dim_brand", "id"))
    broker.fill("rules", [(0, seq, arrived_at, None, body)])
    initial_records = [
        record(1, envelope("brand", {"id": "before its rule"})),
        record(6, envelope("brand", {"id": 2})),
        record(7, envelope("sku", {"id": 1, "title": "it's new"})),
        record(8, None),
    ]
    late_record = record(
        1, envelope("sku", {"id": 1, "title": "old", "price": "5"}), shard=1
    )
    sources = {
        "change_feed": KafkaSource(broker.address, "changes", group="loader"),
        "rule_changes": KafkaSource(broker.address, "rules"),
    }
    store_url = str(tmp_path / "external.sqlite")
    store_options = {
        "store_module": "sqlite3",
        "store_url": store_url,
        "namespace": "main",
        "dialect": "on-conflict",
    }

    for records, rules_table in (
        (initial_records, "rules"),
        ([*initial_records, late_record], "not_read_again"),
    ):
        broker.fill("changes", records)
        dim_sync_live(spark, sources, output, rules_url, rules_table, **store_options)

    with closing(sqlite3.connect(store_url)) as connection:
        assert connection.execute("select * from dim_sku").fetchall() == [
            ("1", "it's new", "5")
        ]
        assert connection.execute("select * from dim_brand").fetchall() == [("2",)]
    kafka_options = {
        name: value
        for name, value in broker.last_options("stream").items()
        if "kafka." in name
    }
    assert kafka_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
        "kafka.isolation.level": "read_committed",
        "kafka.group.id": "loader",
    }


def test_resume_sets_starting_offsets_from_consumer_group_commits(
    spark, broker, folder
):
    folder.add(
        "offset_commits", [(1, "dim_loader", 1, 5, at(0)), (2, "other", 0, 9, at(0))]
    )
    broker.fill(
        "changes",
        [
            record(offset, "body", shard=shard)
            for shard in range(3)
            for offset in (4, 5)
        ],
    )
    sources = folder.file_by_file() | {
        "change_feed": KafkaSource(broker.address, "changes", partitions=3)
    }
    consumed_df = change_table_resume(spark, sources)
    assert collect_sorted(consumed_df, "shard", "log_offset") == [
        (0, 4),
        (0, 5),
        (1, 5),
        (2, 4),
        (2, 5),
    ]
    assert json.loads(broker.last_options("stream")["startingoffsets"]) == {
        "changes": {"0": -2, "1": 5, "2": -2}
    }


def test_relayed_messages_have_null_key_and_source_offset_headers(
    spark, broker, folder
):
    folder.add("change_feed", [record(7, " 木 ", shard=2)] * 2)
    topic_relay_once(spark, folder.path, broker=broker.address)
    headers = [{"key": "shard", "value": b"2"}, {"key": "log_offset", "value": b"7"}]
    assert broker.sent() == [
        {
            "topic": "dirty_data",
            "key": None,
            "value": " 木 ".encode(),
            "headers": headers,
        }
    ]
    assert broker.last_options("write")["kafka.enable.idempotence"] == "true"


@pytest.mark.parametrize(
    "job, topic, key",
    [
        (changelog_publish_stream, "dim_order", b'{"pk":"1"}'),
        (change_select_stream, "order_state", b'{"order_id":"1"}'),
    ],
)
def test_sends_only_latest_message_per_key_in_batch(
    spark, broker, folder, job, topic, key
):
    folder.add("route_rules", rule_rows(rule("order_head", "dim_order", "id")))
    operations = ("insert", "update", "delete")
    folder.add(
        "change_feed",
        [
            record(n, envelope("order_head", {"id": 1}, op))
            for n, op in enumerate(operations)
        ],
    )
    job(spark, folder.path, broker=broker.address)
    assert [
        (message["topic"], message["key"], message["value"])
        for message in broker.sent()
    ] == [(topic, key, None)]
