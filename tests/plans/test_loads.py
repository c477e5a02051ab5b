from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowferry.operators.rules import snapshot_rules, usable
from rowferry.plans.loads import compaction
from rowferry.plans.loads.backfill import (
    dim_sync_batch,
    first_load,
    upsert_selected_sources,
    upsert_whole_row,
)
from rowferry.plans.loads.compaction import store_compact_bucketed
from rowferry.plans.loads.merges import (
    dim_sync_merge_existing,
    parked_replay,
    upsert_with_deletes,
)
from rowferry.plans.loads.versions import (
    get_daily_versions,
    dim_snapshot_as_of,
    store_daily_versions,
)
from rowferry.sinks.commits import CommitLog
from rowferry.sinks.quarantine import Quarantine
from rowferry.sinks.snapshots import SinkTables, read_published
from rowferry.sinks.store import DimensionStore
from rowferry.sources.inputs import Inputs
from tests.builders import DAY, arrow_table, at, envelope, rule_rows, record, rule
from tests.comparing import collect_sorted, collect_cell_values
from tests.models import read_envelope


@pytest.fixture
def shop(folder) -> str:
    """Create inputs with three days of changes to one SKU, plus two invalid records."""
    folder.add(
        "route_rules",
        rule_rows(
            rule("sku", "dim_sku", "id,title,price"), rule("kiosk", "dim_kiosk", "name")
        ),
    )
    folder.add(
        "dim_store",
        [
            ("dim_sku", "1", "title", "stored", at(0)),
            ("dim_old", "9", "id", "9", at(0)),
        ],
    )
    # The truncated body is synthetic test data.
    feed_records = [
        record(
            1,
            envelope("sku", {"id": 1, "title": "first", "price": "5"}, "insert"),
            second=0,
        ),
        record(
            2,
            envelope("sku", {"id": 1, "price": ""}, "delete", database="outlet"),
            second=DAY,
        ),
        record(3, envelope("sku", {"id": 1, "price": "7"}), second=2 * DAY),
        record(4, envelope("sku", {"title": "keyless"})),
        record(5, '{"table":'),
    ]
    folder.add("change_feed", feed_records)
    return folder.path


def read_sku_table(spark, output) -> list[tuple]:
    return collect_sorted(
        SinkTables(spark, f"{output}/tables").table("dim_sku"), "id", "title", "price"
    )


def test_rebuild_reports_invalid_inputs_and_is_idempotent(spark, shop, output):
    for _ in range(2):
        dim_sync_batch(spark, shop, output)
        assert read_sku_table(spark, output) == [("1", "first", "7")]
        assert collect_sorted(
            Quarantine(spark, f"{output}/quarantine").read(), "reason"
        ) == [("malformed",), ("no_pk",)]
        assert collect_sorted(
            read_published(spark, f"{output}/unusable_rules"), "rule_no", "flaw"
        ) == [(2, "key_not_listed")]


def test_upsert_filters_by_database_and_change_type(spark, shop, output):
    upsert_selected_sources(
        spark, shop, output, databases=["shop", "outlet"], types=["insert", "delete"]
    )
    assert read_sku_table(spark, output) == [("1", "first", None)]


def test_whole_row_upsert_nulls_columns_missing_from_latest_write(spark, shop, output):
    upsert_whole_row(spark, shop, output)
    assert read_sku_table(spark, output) == [("1", None, "7")]


@pytest.mark.parametrize(
    "job, title", [(dim_sync_merge_existing, "first"), (upsert_with_deletes, None)]
)
def test_merge_is_idempotent(spark, shop, output, job, title):
    merged_cells = collect_cell_values(job(spark, shop, output))
    assert (
        merged_cells.get(("dim_sku", "1", "title")),
        merged_cells["dim_old", "9", "id"],
    ) == (title, "9")
    assert collect_cell_values(job(spark, shop, output)) == merged_cells
    assert DimensionStore(spark, output).quarantine.read().count() == 2


def test_snapshot_restores_tables_as_of_timestamp(spark, shop, output):
    cells_df = dim_snapshot_as_of(
        spark, shop, output, moment=at(0).replace(tzinfo=None)
    )
    assert read_sku_table(spark, output) == [("1", "first", "5")]
    assert collect_sorted(cells_df.filter("NOT still_current"), "col") == [("price",)]


def test_interrupted_daily_load_resumes_after_last_committed_day(
    spark, shop, output, monkeypatch
):
    store = DimensionStore(spark, output)
    original_publish = CommitLog.publish

    def fail_on_second_day(log, commit):
        if commit.notes.get("day") == "2024-03-10":
            raise ConnectionError("lost before the commit")
        return original_publish(log, commit)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "publish", fail_on_second_day)
        store_daily_versions(spark, shop, output)
    assert collect_cell_values(store.cells())["dim_sku", "1", "price"] == "5"

    counts_df = store_daily_versions(spark, shop, output).filter(
        "sink_table = 'dim_sku'"
    )
    assert collect_sorted(counts_df, "version_day", "filled_cells") == [
        (date(2024, 3, 9 + n), (3, 2, 3)[n]) for n in range(3)
    ]
    versions = get_daily_versions(store)
    assert versions == {"2024-03-09": 1, "2024-03-10": 2, "2024-03-11": 3}
    store.versions.restore(versions["2024-03-10"])
    assert collect_cell_values(store.cells())["dim_sku", "1", "price"] is None


def test_incremental_daily_load_with_late_data_matches_full_reload(
    spark, shop, folder, output
):
    def run_daily_load(path):
        counts = collect_sorted(store_daily_versions(spark, shop, path))
        store = DimensionStore(spark, path)
        return counts, {
            day: collect_cell_values(store.cells(version))
            for day, version in get_daily_versions(store).items()
        }

    run_daily_load(output)
    for offset, arrival_seconds in (
        (10, [2 * DAY + 60, 4 * DAY]),
        (20, [DAY + 60, 3 * DAY]),
    ):
        folder.add(
            "change_feed",
            [
                record(offset + n, envelope("sku", {"id": s}), s)
                for n, s in enumerate(arrival_seconds)
            ],
        )
        assert run_daily_load(output) == run_daily_load(f"{output}-fresh-{offset}")
    next_version = DimensionStore(spark, output).versions.log.next_version()
    store_daily_versions(spark, shop, output)
    assert DimensionStore(spark, output).versions.log.next_version() == next_version


def test_initial_load_routes_full_table_exports(spark, shop, output, tmp_path):
    exported_table = arrow_table(
        "id BIGINT, title STRING, stock INT",
        [(1, ' "a"\n木', 5), (2, "", 5), (None, "keyless", 5)],
    )
    paths = [str(tmp_path / f"{name}.parquet") for name in ("sku", "unrouted")]
    for path in paths:
        pq.write_table(exported_table, path)
    first_load(spark, shop, paths, output)
    assert read_sku_table(spark, output) == [("1", ' "a"\n木', None), ("2", None, None)]
    assert spark.read.text(f"{output}/envelopes").count() == 6


def test_parked_replay_matches_python_reference_and_is_idempotent(
    spark, awkward_dir, output
):
    inputs = Inputs(spark, awkward_dir)
    rules = {
        row.source_table: row
        for row in usable(snapshot_rules(inputs.read("route_rules"))).collect()
    }
    initial_cells = {
        cell[:3]: cell[3:] for cell in collect_sorted(inputs.read("dim_store"))
    }
    candidates, rejected_ids = {}, []
    for arrived_at, parked_id, raw_body in collect_sorted(
        inputs.read("parked_records"), "arrived_at", "parked_id", "raw_body"
    ):
        table, payload = read_envelope((raw_body or b"").decode(errors="replace")) or (
            None,
            {},
        )
        if table in rules and (pk := payload.get(rules[table].key_column)):
            for column in payload.keys() & rules[table].names:
                candidates[rules[table].sink_table, pk, column] = (
                    payload[column] or None,
                    arrived_at,
                    parked_id,
                )
        else:
            rejected_ids.append((parked_id,))
    upserts = {
        key: latest
        for key, latest in candidates.items()
        if key not in initial_cells or latest[1] > initial_cells[key][1]
    }
    assert 0 < len(upserts) < len(candidates)

    assert {
        row[:3]: row[3:]
        for row in collect_sorted(parked_replay(spark, awkward_dir, output))
    } == {
        key: (value, initial_cells.get(key, [None])[0], parked_id)
        for key, (value, _, parked_id) in upserts.items()
    }
    final_cells = collect_sorted(
        DimensionStore(spark, output).cells(), *inputs.read("dim_store").columns
    )
    assert {cell[:3]: cell[3:] for cell in final_cells} == initial_cells | {
        key: latest[:2] for key, latest in upserts.items()
    }
    assert collect_sorted(
        read_published(spark, f"{output}/still_parked"), "parked_id"
    ) == sorted(rejected_ids)
    assert parked_replay(spark, awkward_dir, output).count() == 0


def test_compaction_respects_salt_buckets_option_and_distributes_keys_evenly(
    spark, folder, output
):
    options = [
        ("a", " SALT_BUCKETS = 4 "),
        ("a", "SALT_BUCKETS = 2"),
        ("b", "SALT_BUCKETS = 4"),
    ]
    options += [
        ("c", option)
        for option in (
            "SALT_BUCKETS = 04",
            "SALT_BUCKETS = 257",
            "SALT_BUCKETS=4",
            None,
        )
    ]
    rules = [
        rule(f"table {i}", sink, "id", extend=option)
        for i, (sink, option) in enumerate(options)
    ]
    folder.add(
        "route_rules",
        rule_rows(*rules, rule("unusable", "c", "name", extend="SALT_BUCKETS = 8")),
    )
    columns = {"id": "x", "blank": "", "cleared": None}
    cells = [
        (sink, str(pk), name, columns[name], at(0))
        for sink in "abc"
        for pk in range(1000)
        for name in columns
    ]
    folder.add("dim_store", [*cells, ("a", "all cleared", "id", None, at(0))])

    rows = collect_sorted(store_compact_bucketed(spark, folder.path, output))

    assert Counter(
        (sink, non_null_count, num_buckets)
        for sink, _, non_null_count, num_buckets, _ in rows
    ) == dict.fromkeys([("a", 2, 4), ("b", 2, 4), ("c", 2, 1)], 1000)
    buckets_a, buckets_b = (
        {pk: bucket for sink, pk, _, _, bucket in rows if sink == target_sink}
        for target_sink in "ab"
    )
    assert buckets_a == buckets_b
    assert max(Counter(buckets_a.values()).values()) < 300
    assert sorted(path.name for path in Path(output).glob("*/part=a/*")) == [
        f"bucket={n}" for n in range(4)
    ]
    written_cells = collect_sorted(
        read_published(spark, output), "sink_table", "pk", "col", "val", "written_at"
    )
    assert written_cells == sorted(cell for cell in cells if cell[3] is not None)


def test_compaction_does_not_commit_on_data_loss(spark, shop, output, monkeypatch):
    original_with_bucket = compaction.with_bucket
    monkeypatch.setattr(
        compaction,
        "with_bucket",
        lambda cells_df, rules_df: original_with_bucket(
            cells_df.filter("pk = '1'"), rules_df
        ),
    )
    with pytest.raises(RuntimeError, match="differs"):
        store_compact_bucketed(spark, shop, output)
    assert CommitLog(spark, output).head() is None
