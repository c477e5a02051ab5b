import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from rowferry.operators.catalog import CATALOG_SCHEMA, new_tables
from rowferry.operators.rules import build_rule_versions
from rowferry.sources.inputs import Inputs
from rowferry.sources.jdbc import snapshot_as_changes
from rowferry.sources.kafka import Broker, decode_records
from rowferry.sources.schemas import SCHEMAS
from tests.builders import at, create_df, rule_rows, record, rule
from tests.comparing import collect_sorted

KAFKA_RECORD_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def test_inputs_resolve_from_directory_or_explicit_path(spark, folder):
    folder.add("change_feed", [record(1, "body")])
    for locations in (
        folder.path,
        {"change_feed": f"{folder.path}/change_feed.parquet"},
    ):
        assert collect_sorted(Inputs(spark, locations).read("change_feed")) == [
            record(1, "body")
        ]


@pytest.mark.parametrize("kind", ["change_feed", "rule_changes", "keyed_changelog"])
def test_decoded_kafka_records_match_declared_schema(spark, kind):
    decoded_df = decode_records(create_df(spark, KAFKA_RECORD_SCHEMA, []), kind)
    assert (
        decoded_df.schema.simpleString()
        == StructType.fromDDL(SCHEMAS[kind]).simpleString()
    )


def test_kafka_decoding_handles_null_and_invalid_utf8_values(spark):
    raw_df = create_df(
        spark,
        KAFKA_RECORD_SCHEMA,
        [(None, None, "t", 2, 5, at(0)), ("木".encode(), b"a\xff", "t", 2, 6, at(1))],
    )
    assert collect_sorted(decode_records(raw_df, "change_feed")) == [
        (2, 5, at(0), None, None),
        (2, 6, at(1), "木", "a�"),
    ]
    with pytest.raises(SparkRuntimeException, match="single partition"):
        decode_records(raw_df, "rule_changes").collect()
    with pytest.raises(ValueError, match="no log"):
        decode_records(raw_df, "dim_store")


def test_broker_repr_hides_settings():
    # This is a dummy password for the test.
    assert "hunter2" not in repr(Broker("broker:9092", {"ssl.key.password": "hunter2"}))


def test_snapshot_rule_with_most_columns_defines_shared_sink_schema(spark):
    narrow_rules = [rule(f"legacy_{i}", "dim_member", "id,login") for i in range(20)]
    snapshot_df = create_df(
        spark,
        "route_rules",
        rule_rows(*narrow_rules, rule("member", "dim_member", "id,login,level")),
    )
    new_tables_df = new_tables(
        create_df(spark, CATALOG_SCHEMA, []),
        build_rule_versions(snapshot_as_changes(snapshot_df)),
    )
    assert collect_sorted(new_tables_df, "col_no", "col", "created_seq < 0") == [
        (1, "id", 1),
        (2, "login", 1),
        (3, "level", 1),
    ]
