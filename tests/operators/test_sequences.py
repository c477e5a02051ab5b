"""Compare range-bucketed window operators with a Python reference on skewed data where one key has half the rows."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from rowferry.operators.sequences import (
    RANGE_BUCKET_COLUMNS,
    count_value_changes,
    with_range_buckets,
    with_previous_non_null,
    with_row_number_and_lead,
)
from tests.builders import at, create_df
from tests.comparing import collect_sorted

SCHEMA = "key STRING, time TIMESTAMP, n INT, often INT, seldom INT"
ORDER = ["time", "n"]


def history(seconds: int = 50) -> list[tuple]:
    rng = Random(3)
    return [
        (
            rng.choice(("hot", "hot", None, f"key {rng.randrange(200)}")),
            at(rng.randrange(seconds)),
            n,
            rng.choice((1, 2, None)),
            n if rng.random() < 0.003 else None,
        )
        for n in range(3000)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    rows_by_key = defaultdict(list)
    for row in sorted(set(rows), key=lambda row: row[1:3]):
        rows_by_key[row[0]].append(row)
    return rows_by_key


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize(
    "rows",
    [history(), history(seconds=1), history() + [("one", at(7), -1, 1, 1)] * 1500],
    ids=["hot key", "all in one instant", "one record delivered very often"],
)
def test_range_bucket_size_is_bounded_under_skew(spark, as_if_large, rows):
    bucket_sizes_df = (
        with_range_buckets(create_df(spark, SCHEMA, rows), ["key"], ORDER)
        .groupBy(*RANGE_BUCKET_COLUMNS)
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 0.05 * len(rows)


def test_previous_non_null_values_carry_forward_across_buckets(spark, either_size):
    rows = history()
    expected = []
    for key, key_rows in group_by_key(rows).items():
        last_dense, last_sparse = (None, -5) if key == "hot" else (None, None)
        for row in key_rows:
            expected.append((row[2], last_dense, last_sparse))
            last_dense = row[3] or last_dense
            last_sparse = last_sparse if row[4] is None else row[4]
    rows_with_duplicates_and_seed = rows + rows[::7] + [("hot", None, None, None, -5)]
    result_df = with_previous_non_null(
        create_df(spark, SCHEMA, rows_with_duplicates_and_seed),
        ["key"],
        ORDER,
        {"often": "a", "seldom": "b"},
    )
    assert collect_sorted(result_df, "n", "a", "b") == sorted(expected)


def test_row_number_and_lead_span_buckets(spark, either_size):
    rows = history()
    expected = [
        (
            row[2],
            row_number,
            key_rows[row_number][1] if row_number < len(key_rows) else None,
        )
        for key_rows in group_by_key(rows).values()
        for row_number, row in enumerate(key_rows, 1)
    ]
    numbered_df = with_row_number_and_lead(
        create_df(spark, SCHEMA, rows), ["key"], ORDER, "number", "until"
    )
    assert collect_sorted(numbered_df, "n", "number", "until") == sorted(expected)


def test_counts_value_changes_in_sort_order(spark):
    rows = [
        ("k", at(0), n, value, None)
        for n, value in ((3, 1), (0, 1), (2, 2), (1, 1), (2, 2))
    ]
    assert collect_sorted(
        count_value_changes(
            create_df(spark, SCHEMA, rows), ["key"], ORDER, F.col("often")
        )
    ) == [("k", 4, 2, 2, 1)]
