"""Validate approximation and prediction jobs against exact results and held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from math import sqrt

import numpy as np
import pytest

from rowferry.operators.rules import snapshot_rules
from rowferry.plans.monitoring.traffic import (
    estimate_latency_quantiles,
    dim_cardinality_approx,
    feed_delay_quantiles,
    estimate_key_cardinality,
)
from rowferry.plans.monitoring.volume import (
    expected_counts,
    feed_volume_forecast,
    detect_last_day_anomalies,
)
from rowferry.plans.rules.suggestions import rule_suggest, suggest_rules
from rowferry.sources.inputs import Inputs
from rowferry.specs import load_sql_spec
from tests.builders import DAY, HOUR, at, envelope, create_df, rule_rows, record, rule
from tests.comparing import collect_sorted, fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def inputs_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(row: tuple, delays: list[int]) -> None:
    _, envelope_count, *estimates, max_delay = row
    assert (envelope_count, max_delay) == (len(delays), delays[-1])
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = bisect_left(delays, estimate) + 1
        max_rank = bisect_right(delays, estimate)
        tolerance = 0.002 * envelope_count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * envelope_count <= max_rank + tolerance


def test_delay_quantiles_are_within_rank_tolerance(spark, inputs_dir):
    delays = dict(
        fetch_sql_rows(load_sql_spec(feed_delay_quantiles, "sorted_delays"), inputs_dir)
    )
    rows = collect_sorted(feed_delay_quantiles(spark, inputs_dir))
    assert [row[0] for row in rows] == sorted(delays)
    for row in rows:
        assert_quantiles(row, delays[row[0]])


def test_delay_quantiles_are_within_tolerance_after_sketch_compression(spark):
    arrived_at_expr = "timestamp_millis(id * 7919 % 200000) AS arrived_at"
    body_expr = f"'{envelope('t', {}, ts=100)}' AS body"
    feed_df = spark.range(200_000).selectExpr(
        "id % 3 AS shard", "id AS log_offset", arrived_at_expr, body_expr
    )
    assert_quantiles(
        estimate_latency_quantiles(feed_df).first(), list(range(-100_000, 100_000))
    )


def test_cardinality_estimates_are_within_tolerance(spark, inputs_dir):
    exact_rows = sorted(
        fetch_sql_rows(load_sql_spec(dim_cardinality_approx, "daily_keys"), inputs_dir)
    )
    cumulative_keys = defaultdict(set)
    for row, (sink, day, write_count, keys) in zip(
        collect_sorted(dim_cardinality_approx(spark, inputs_dir)),
        exact_rows,
        strict=True,
    ):
        cumulative_keys[sink].update(keys)
        assert row[:3] == (sink, day, write_count)
        assert row[3:] == pytest.approx(
            (len(keys), len(cumulative_keys[sink])), rel=0.05, abs=2
        )


def test_cardinality_estimates_are_within_tolerance_when_sketches_are_full(spark):
    arrived_at_expr = f"timestamp_seconds(id % 2 * {DAY}) AS arrived_at"
    pk_expr = "string(id DIV 2 + id % 2 * 100000) AS pk"
    writes_df = spark.range(600_000).selectExpr(
        "0L AS shard", "id AS log_offset", "'t' AS sink_table", arrived_at_expr, pk_expr
    )
    estimates = collect_sorted(
        estimate_key_cardinality(writes_df),
        "arrival_day",
        "keys_that_day",
        "keys_to_date",
    )
    assert [n for row in estimates for n in row[1:]] == pytest.approx(
        [300_000, 300_000, 300_000, 400_000], rel=0.03
    )


def test_forecast_is_no_worse_than_hourly_mean_baseline_on_held_out_day(
    spark, larger_sample_dir
):
    hourly_rows = fetch_sql_rows(
        load_sql_spec(feed_volume_forecast, "hourly_envelopes"), larger_sample_dir
    )
    counts = {row[:3]: row[3] for row in hourly_rows}
    first_day, *_, last_day = sorted({day for _, day, _ in counts})
    hourly_means = defaultdict(float)
    for (table, day, hour), count in counts.items():
        if day < last_day:
            hourly_means[table, hour] += count / (last_day - first_day).days
    tables = sorted({table for table, _ in hourly_means})

    rows = collect_sorted(feed_volume_forecast(spark, larger_sample_dir))

    assert [
        (table, start.date(), start.hour, actual) for table, start, actual, _, _ in rows
    ] == [
        (table, last_day, hour, counts.get((table, last_day, hour), 0))
        for table in tables
        for hour in range(24)
    ]
    assert all(
        alert == (abs(actual - expected) > 4 * sqrt(expected + 1))
        for _, _, actual, expected, alert in rows
    )
    squared_error = sum((actual - expected) ** 2 for _, _, actual, expected, _ in rows)
    assert squared_error <= sum(
        (actual - hourly_means[table, start.hour]) ** 2
        for table, start, actual, _, _ in rows
    )


def test_flags_outage_and_spike_without_false_alert_from_earlier_spike(spark):
    volumes = np.random.default_rng(1).poisson([30] * 8 + [60] * 16, size=(12, 24))
    volumes[3, 5], volumes[11, 10], volumes[11, 20] = 3000, 0, 200
    arrival_seconds = [
        day * DAY + hour * HOUR
        for (day, hour), count in np.ndenumerate(volumes)
        for _ in range(count)
    ]
    feed_df = create_df(
        spark,
        "change_feed",
        [
            record(n, envelope("t", {}), second)
            for n, second in enumerate(arrival_seconds)
        ],
    )
    alerts = collect_sorted(
        detect_last_day_anomalies(feed_df).filter("alert"), "hour_start"
    )
    assert alerts == [(at(11 * DAY + 10 * HOUR),), (at(11 * DAY + 20 * HOUR),)]


def test_single_spike_effect_on_forecast_decays_smoothly(spark):
    def get_forecast_excess(num_days):
        counts = [
            ("t", day, hour, 30 if day else 3000)
            for day in range(num_days)
            for hour in range(24)
        ]
        history_df = create_df(
            spark, "source_table STRING, day INT, hour INT, envelopes BIGINT", counts
        )
        return expected_counts(history_df, num_days).first().expected - 30

    excess_counts = [get_forecast_excess(num_days) for num_days in range(1, 13)]
    assert excess_counts[0] == pytest.approx(2970)
    assert all(
        0.25 < current / previous < 1 for previous, current in pairwise(excess_counts)
    )


def test_suggests_held_out_dimension_rules_and_identifies_fact_tables(
    spark, larger_sample_dir
):
    inputs = Inputs(spark, larger_sample_dir)
    rules_df = snapshot_rules(inputs.read("route_rules")).filter(
        "source_table NOT IN ('brand', 'coupon', 'code_list')"
    )
    suggestions = {
        row.source_table: row
        for row in suggest_rules(inputs.read("change_feed"), rules_df).collect()
    }
    for table, key, column in (
        ("brand", "id", "name"),
        ("coupon", "id", "amount"),
        ("code_list", "code", "label"),
    ):
        assert (suggestions[table].verdict, suggestions[table].sink_pk) == (
            "dimension",
            key,
        )
        assert {key, column} <= set(suggestions[table].sink_columns.split(","))
    assert {
        suggestions[table].verdict
        for table in ("order_line", "order_head", "payment", "review")
    } == {"fact"}


def test_suggestions_classify_every_unrouted_table_and_cover_all_columns(spark, folder):
    payloads = {
        "sku": {"id": 1},
        "SKU ": {"id": 1},
        "a b": {"id": 1, "x,y": 1},
        "keyless": {"id": None},
    }
    bodies = [envelope(table, data) for table, data in payloads.items()] * 30
    bodies += ["", None, envelope("idle", {}, "bootstrap-start")]
    bodies += [
        envelope("a b", {"id": 1, "new": 1}),
        envelope("rare", {"id": 1}),
        envelope("log", {"id": 1}, "insert"),
    ]
    folder.add(
        "change_feed", [record(offset, body) for offset, body in enumerate(bodies)]
    )
    folder.add("route_rules", rule_rows(rule("sku", "dim_sku", "id")))
    columns = ("source_table", "verdict", "sink_table", "sink_columns", "rare_columns")
    assert collect_sorted(rule_suggest(spark, folder.path), *columns) == [
        ("SKU ", "misspelt", None, None, None),
        ("a b", "dimension", "dim_a_b", "id", '["new","x,y"]'),
        ("idle", "no_changes", None, None, None),
        ("keyless", "no_key", None, None, None),
        ("log", "fact", None, None, None),
        ("rare", "dimension", "dim_rare", "id", "[]"),
    ]
