import pytest

from rowferry.operators import records
from rowferry.operators.records import rebalance_records
from rowferry.plans.routing.accounting import route_counts
from rowferry.sources.inputs import Inputs
from rowferry.streaming.counters import feed_dedup_stream
from rowferry.streaming.runner import StreamOptions, run_stream
from tests.builders import record
from tests.comparing import get_query_plan, collect_sorted

LARGE_ROW_COUNT = 50_000


@pytest.fixture(params=["small", "large"])
def size(request, monkeypatch) -> str:
    """Patch the task size thresholds so a tiny input is treated as either small or large."""
    monkeypatch.setattr(records, "_PARSE_TASK_BYTES", 1)
    if request.param == "large":
        monkeypatch.setattr(records, "_SCAN_TASK_BYTES", 0)
    return request.param


def test_deduplicates_hot_records_and_preserves_delivery_counts(spark, folder, size):
    folder.add(
        "change_feed",
        [record(1, "mass")] * LARGE_ROW_COUNT
        + [record(1, "other", shard=1)]
        + [record(2, "twice")] * 2,
    )

    rows = collect_sorted(
        rebalance_records(Inputs(spark, folder.path).read("change_feed")),
        "body",
        "deliveries",
    )

    assert rows == [("mass", LARGE_ROW_COUNT), ("other", 1), ("twice", 1), ("twice", 1)]
    outcomes = collect_sorted(route_counts(spark, folder.path), "outcome", "n_rows")
    assert outcomes == [("not_envelope", 3), ("redelivered", LARGE_ROW_COUNT)]
    assert collect_sorted(
        feed_dedup_stream(spark, folder.path), "records", "deliveries"
    ) == [(1, 1), (1, 2), (1, LARGE_ROW_COUNT)]


def test_input_without_hot_records_is_shuffled_only_when_small(spark, folder, size):
    folder.add("change_feed", [record(offset, "body") for offset in range(1000)] * 2)
    assert (
        "Exchange"
        in get_query_plan(
            rebalance_records(Inputs(spark, folder.path).read("change_feed"))
        )
    ) == (size == "small")


def test_rebalancing_micro_batch_triggers_no_extra_spark_job(
    spark, folder, output, size
):
    folder.add(
        "change_feed", [record(1, "mass")] * LARGE_ROW_COUNT + [record(2, "twice")] * 2
    )
    sc, observed = spark.sparkContext, []

    def process_batch(batch_df, token):
        rebalanced_df = rebalance_records(batch_df)
        observed.append(
            sc.statusTracker().getJobIdsForGroup(
                sc.getLocalProperty("spark.jobGroup.id")
            )
        )
        observed.append(collect_sorted(rebalanced_df, "body", "deliveries"))

    run_stream(
        Inputs(spark, folder.path).stream("change_feed"),
        process_batch,
        StreamOptions(output),
    )
    assert observed == [[], [("mass", LARGE_ROW_COUNT), ("twice", 2)]]
