from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.operators.changelog import (
    compact,
    message_columns,
    to_retract_stream,
    decode_messages,
)
from tests.builders import HOUR, at, create_df, keyed_record
from tests.comparing import collect_sorted


def test_retract_stream_emits_inserts_updates_and_deletes(spark):
    values = (None, "a", "a", None, None, "b")
    changelog = create_df(
        spark,
        "keyed_changelog",
        [keyed_record("t", offset, "k", value) for offset, value in enumerate(values)],
    )
    assert collect_sorted(
        to_retract_stream(changelog), "log_offset", "row_kind", "image"
    ) == [
        (1, "insert", "a"),
        (2, "update_after", "a"),
        (2, "update_before", "a"),
        (3, "delete", "a"),
        (5, "insert", "b"),
    ]


def test_compaction_applies_tombstone_retention_per_topic(spark):
    records = [
        keyed_record("t", 0, "expired", None, second=-0.001),
        keyed_record("t", 1, "at the limit", None, second=0),
        keyed_record("t", 2, "live", "v", second=-9 * HOUR),
        keyed_record("t", 3, None, "keyless", second=HOUR),
        keyed_record("busy", 4, "k", "v", second=9 * HOUR),
    ]
    compacted = compact(
        create_df(spark, "keyed_changelog", records), timedelta(hours=1)
    )
    assert collect_sorted(compacted, "log_offset") == [(1,), (2,), (4,)]


def test_typed_rows_round_trip_through_messages(spark):
    key_schema = "id BIGINT, shop STRING"
    value_schema = "price DECIMAL(9,2), day DATE, seen TIMESTAMP, active BOOLEAN"
    rows = [
        (1, 'a "b"', Decimal("1.10"), date(2024, 2, 29), at(1.5), True),
        (2, "", None, None, None, None),
    ]
    df = create_df(spark, f"{key_schema}, {value_schema}", rows)
    messages = df.select(
        message_columns(["id", "shop"], df.columns, deleted=F.lit(False))
    )
    assert (
        collect_sorted(
            decode_messages(
                messages,
                StructType.fromDDL(key_schema),
                StructType.fromDDL(value_schema),
            ).drop("msg_key")
        )
        == rows
    )
