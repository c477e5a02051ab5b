from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowferry.functions.statements import (
    add_column_statement,
    validate_namespace,
    create_table_statement,
    upsert_statement,
)
from rowferry.functions.text import (
    as_boolean,
    as_money,
    as_whole_number,
    loose_name,
    split_names,
)
from rowferry.functions.times import epoch_hour, event_time, hour_start, utc_day
from tests.builders import create_df
from tests.comparing import collect_sorted

TEXT_CASES = {
    split_names: {
        "a,b": ["a", "b"],
        "a, b,,": ["a", " b"],
        ",a,,b": ["", "a", "", "b"],
        ",": [],
        "": [],
        None: None,
    },
    loose_name: {" SKU ": "sku", "Ü\t": "Ü\t"},
    as_money: {
        "-12.5": Decimal("-12.50"),
        "007": 7,
        "1.234": None,
        " 1": None,
        "1\n": None,
        "1" * 13: None,
    },
    as_whole_number: {
        "-5": -5,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "1.0": None,
        "٣": None,
    },
    as_boolean: {"true": True, "false": False, "TRUE": None, "1": None},
    event_time: {
        "60": datetime(1970, 1, 1, 0, 1, tzinfo=UTC),
        "1709500000000": None,
        "-1": None,
        "1\n": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_parsing_and_normalization(spark, function):
    df = create_df(spark, "text STRING", [(text,) for text in TEXT_CASES[function]])
    assert (
        dict(collect_sorted(df.select("text", function(F.col("text")))))
        == TEXT_CASES[function]
    )


def test_day_and_hour_truncation_uses_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 4, 23, 30, tzinfo=UTC),
    ]
    df = create_df(spark, "moment TIMESTAMP", [(ts,) for ts in timestamps])
    ts_col = F.col("moment")
    assert collect_sorted(
        df.select(utc_day(ts_col), hour_start(epoch_hour(ts_col)))
    ) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC)),
        (date(2024, 3, 4), datetime(2024, 3, 4, 23, tzinfo=UTC)),
    ]


def test_builds_ddl_and_upsert_statements(spark):
    table = F.lit("dim_brand")
    columns = F.lit(["name", "id", "note", "logo"])
    payload = F.expr(r"map('id', '7', 'note', NULL, 'name', 'O\'Hara\\', 'other', 'x')")
    statements_df = spark.range(1).select(
        create_table_statement(
            "dims", table, columns, F.lit("id"), F.lit(" VERSIONS = 2")
        ),
        add_column_statement("dims", table, F.lit("rank")),
        upsert_statement("dims", table, columns, payload),
    )
    assert tuple(statements_df.first()) == (
        "create table if not exists dims.dim_brand"
        "(name varchar,id varchar primary key,note varchar,logo varchar) VERSIONS = 2",
        "alter table dims.dim_brand add if not exists rank varchar",
        "upsert into dims.dim_brand(name,id,note) values('O''Hara\\','7','')",
    )


@pytest.mark.parametrize("namespace", ["", "a.b", "x; drop", "dims\n"])
def test_namespace_must_be_plain_identifier(namespace):
    with pytest.raises(ValueError, match="plain identifier"):
        validate_namespace(namespace)
