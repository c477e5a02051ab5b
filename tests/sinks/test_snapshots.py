import pytest

from rowferry.sinks.snapshots import SinkTables, publish, read_published
from tests.builders import create_df
from tests.comparing import collect_sorted

CELL_SCHEMA = "sink_table STRING, pk STRING, col STRING, val STRING"


def test_publish_replaces_snapshot_only_if_validation_passes(spark, output):
    def fail_validation(written_df):
        raise ValueError("incomplete")

    with pytest.raises(LookupError):
        read_published(spark, output)
    publish(create_df(spark, "name STRING", [("first",)]), output)
    publish(
        create_df(spark, "name STRING", [("second",), (None,)]),
        output,
        folder_by="name",
    )
    with pytest.raises(ValueError, match="incomplete"):
        publish(
            create_df(spark, "name STRING", [("third",)]), output, check=fail_validation
        )
    assert collect_sorted(read_published(spark, output)) == [(None,), ("second",)]


def test_each_sink_is_a_parquet_table_with_its_own_schema(spark, output):
    cells = [
        ("dim_a", "1", "id", "1"),
        ("dim_a", "1", "name", None),
        ("dim_a", "2", "name", None),
    ]
    tables = SinkTables(spark, output)
    tables.replace(
        create_df(spark, CELL_SCHEMA, cells),
        {"dim_a": ["name", "id"], "dim_empty": ["code"]},
    )
    table_df = spark.read.parquet(tables.folders()["dim_a"])
    assert table_df.dtypes == [("_pk", "string"), ("name", "string"), ("id", "string")]
    assert collect_sorted(table_df) == [("1", None, "1"), ("2", None, None)]
    assert (tables.table("dim_empty").columns, tables.table("dim_empty").count()) == (
        ["_pk", "code"],
        0,
    )


def test_arbitrary_table_and_column_names_round_trip(spark, output):
    names = [
        "kind",
        "Kind",
        "kind_",
        "_pk",
        "a.b",
        "back`tick",
        "it's",
        "${x}",
        " ",
        "",
    ]
    cells = sorted(
        (sink, "1", name, f"value {n}")
        for sink in ("_a", "../b")
        for n, name in enumerate(names)
    )
    tables = SinkTables(spark, output)
    tables.replace(create_df(spark, CELL_SCHEMA, cells), {"_a": names, "../b": names})
    assert collect_sorted(tables.cells()) == cells
