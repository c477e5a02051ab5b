"""Test inputs with unusual shapes, such as wide tables and sparse offset ranges."""

from random import Random

import pytest

from rowferry.plans.audits.upserts import upsert_skip_unchanged
from rowferry.plans.dimensions.history import dim_history
from rowferry.plans.loads.backfill import dim_sync_batch
from rowferry.plans.monitoring.offsets import feed_offset_audit, find_offset_ranges
from rowferry.sources.inputs import Inputs
from rowferry.sources.schemas import SCHEMAS
from rowferry.specs import load_sql_spec
from tests.builders import envelope, rule_rows, record, rule
from tests.comparing import assert_matches_sql


@pytest.fixture(autouse=True)
def a_file_per_input(folder):
    for input_name in SCHEMAS:
        folder.add(input_name, [])


@pytest.mark.parametrize("job", [dim_history, upsert_skip_unchanged, dim_sync_batch])
def test_wide_table_results_match_sql_spec(spark, folder, job):
    rng = Random(2)
    column_names = [f"c{i}" for i in range(300)]
    payloads = (
        {"id": rng.randrange(3)}
        | dict.fromkeys(rng.sample(column_names, 40), n % 2 or None)
        for n in range(30)
    )
    folder.add(
        "change_feed",
        [
            record(offset, envelope("wide", data))
            for offset, data in enumerate(payloads)
        ],
    )
    folder.add(
        "route_rules",
        rule_rows(rule("wide", "dim_wide", ",".join(["id", *column_names]))),
    )
    assert_matches_sql(job(spark, folder.path), load_sql_spec(job), folder.path)


def test_offset_ranges_spanning_or_skipping_blocks_match_sql_spec(spark, folder):
    offsets = [
        *range(-20, 40),
        *Random(2).choices(range(41, 300), k=300),
        *(2**power for power in range(10, 60)),
    ]
    folder.add("change_feed", [record(offset, None, second=0) for offset in offsets])
    ranges_df = find_offset_ranges(
        Inputs(spark, folder.path).read("change_feed"), block_bits=3
    )
    assert_matches_sql(ranges_df, load_sql_spec(feed_offset_audit), folder.path)
