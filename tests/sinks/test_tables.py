from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from rowferry.sinks.commits import CommitLog
from rowferry.sinks.tables import AppendTable, MergeTable, RecordTable
from rowferry.sources.schemas import SCHEMAS
from tests.builders import HOUR, START, create_df, record
from tests.comparing import collect_sorted, corrupt_files

COUNT_SCHEMA = "name STRING, n BIGINT"


def sum_per_name(counts):
    return counts.groupBy("name").agg(F.sum("n").alias("n"))


def refuse_to_publish(log, commit):
    raise ConnectionError("lost before the commit")


def test_head_returns_latest_commit_for_any_version_count(spark, output):
    log, head = CommitLog(spark, output), None
    for _ in range(20):
        assert log.head() == head
        head = log.publish_after(head, [])
    assert [commit.version for commit in log.lineage()] == list(reversed(range(20)))


def test_conflicting_commit_from_second_writer_fails(spark, output):
    CommitLog(spark, output).publish_after(None, ["first"])
    with pytest.raises(FileExistsError):
        CommitLog(spark, output).publish_after(None, ["second"])


def test_append_is_idempotent_for_replayed_batch(spark, output):
    table = AppendTable(spark, output, COUNT_SCHEMA)
    for token in ("q/0", "q/0", "q/1"):
        table.append(create_df(spark, COUNT_SCHEMA, [(token, 1)]), token)
    assert collect_sorted(table.read()) == [("q/0", 1), ("q/1", 1)]


def test_uncommitted_rows_are_not_visible(spark, output, monkeypatch):
    table = AppendTable(spark, output, COUNT_SCHEMA, folder_by="name")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "publish", refuse_to_publish)
        table.append(create_df(spark, COUNT_SCHEMA, [("a", 1)]), "q/0")
    assert collect_sorted(table.read()) == []
    table.append(create_df(spark, COUNT_SCHEMA, [("a", 1)]), "q/0")
    assert collect_sorted(table.read()) == [("a", 1)]


def test_small_appends_are_compacted_without_data_loss(spark, output):
    table = AppendTable(spark, output, COUNT_SCHEMA, folder_by="name", fan_in=2)
    for n in range(6):
        table.append(create_df(spark, COUNT_SCHEMA, [("a", n)] if n != 2 else []))
    assert collect_sorted(table.read(), "n") == [(0,), (1,), (3,), (4,), (5,)]
    assert len(table.read().inputFiles()) == 2
    assert (
        len(table.unused_folders(keep_versions=1))
        == len(list(Path(output).glob("part=a/load=*"))) - 2
    )


def test_arbitrary_partition_values_get_separate_directories(spark, output):
    names = ["plain", "../up", "_hidden", "a=b", "", "木" * 300, "7"]
    table = AppendTable(spark, output, COUNT_SCHEMA, folder_by="name", gather=True)
    table.append(create_df(spark, COUNT_SCHEMA, [(name, 1) for name in names]))
    assert len(list(Path(output).glob("part=*/load=*/*.parquet"))) == len(names)
    assert [collect_sorted(table.read(only=name)) for name in names] == [
        [(name, 1)] for name in names
    ]


def test_redelivered_records_are_deduplicated_regardless_of_delay(spark, output):
    table = RecordTable(spark, output, SCHEMAS["change_feed"])
    for offsets in ([], [1, 1, 2], [50], [], [60, 61], [1, 3, 61, 62], [3]):
        table.append(
            create_df(
                spark, "change_feed", [record(offset, "body") for offset in offsets]
            )
        )
    assert collect_sorted(table.read(), "log_offset") == [
        (1,),
        (2,),
        (3,),
        (50,),
        (60,),
        (61,),
        (62,),
    ]


def test_in_order_batch_does_not_scan_older_loads(spark, output):
    table = RecordTable(spark, output, SCHEMAS["change_feed"])
    first_commit = table.append(create_df(spark, "change_feed", [record(1, "body")]))
    table.append(create_df(spark, "change_feed", [record(2, "body")]))
    corrupt_files(Path(output).glob(f"load={first_commit.added[0]}/*/*.parquet"))
    latest_commit = table.append(
        create_df(spark, "change_feed", [record(2, "body"), record(3, "body")])
    )
    assert collect_sorted(table.added_by(latest_commit), "log_offset") == [(3,)]


def test_late_record_lookup_reads_only_its_hour_partition_and_latest_commit_marker(
    spark, output
):
    table = RecordTable(spark, output, SCHEMAS["change_feed"])
    for hour in range(50):
        head = table.append(
            create_df(spark, "change_feed", [record(hour, "body", hour * HOUR)])
        )
    assert len(head.loads) == 5

    target_partition = f"hour={int(START.timestamp()) // HOUR + 3}"
    corrupt_files(
        file
        for file in Path(output).glob("load=*/hour=*/*.parquet")
        if file.parent.name != target_partition
    )
    corrupt_files(
        marker
        for marker in Path(output).glob("_commits/*.json")
        if marker.stem != str(head.version)
    )
    batch = [
        record(3, "again", 3 * HOUR),
        record(99, "late", 3 * HOUR),
        record(50, "new", 50 * HOUR),
    ]
    assert collect_sorted(
        table.added_by(table.append(create_df(spark, "change_feed", batch))), "body"
    ) == [("late",), ("new",)]


def test_key_lookup_handles_loads_with_different_bucket_counts(
    spark, output, monkeypatch
):
    table = MergeTable(spark, output, COUNT_SCHEMA, sum_per_name, lookup_key=["name"])
    for num_buckets in (2, 8):
        monkeypatch.setattr("rowferry.sinks.tables.MIN_BUCKETS", num_buckets)
        head = table.merge(
            create_df(spark, COUNT_SCHEMA, [(str(n), 1) for n in range(100)])
        )
    matched_df = table.read_commit(head, keys=create_df(spark, "name STRING", [("7",)]))
    assert (collect_sorted(matched_df), len(matched_df.inputFiles())) == ([("7", 2)], 2)
    names = [
        pq.ParquetFile(file).read()["name"].to_pylist()
        for file in Path(output).glob("load=*/*/*.parquet")
    ]
    assert [sorted(column) for column in names] == names


def test_compaction_limits_load_count_and_keeps_all_versions_readable(spark, output):
    table = MergeTable(spark, output, COUNT_SCHEMA, sum_per_name, fan_in=2)
    commits = [
        table.merge(create_df(spark, COUNT_SCHEMA, [("a", 1), ("a", 1)]))
        for _ in range(5)
    ]
    assert [len(commit.loads) for commit in commits] == [1, 1, 2, 1, 2]
    assert [collect_sorted(table.read_commit(commit)) for commit in commits] == [
        [("a", n)] for n in (2, 4, 6, 8, 10)
    ]

    active_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    unused_dirs = {
        Path(folder).name for folder in table.unused_folders(keep_versions=1)
    }
    assert (
        unused_dirs
        == {folder.name for folder in Path(output).glob("load=*")} - active_dirs
    )


def test_failed_merge_leaves_table_unchanged(spark, output):
    table = MergeTable(spark, output, COUNT_SCHEMA, sum_per_name)
    table.merge(create_df(spark, COUNT_SCHEMA, [("a", 1)]))
    with pytest.raises(SparkRuntimeException, match="broken"):
        table.merge(
            spark.range(9).selectExpr(
                "'a' AS name", "if(id < 8, id, raise_error('broken')) AS n"
            )
        )
    assert (table.log.next_version(), collect_sorted(table.read())) == (1, [("a", 1)])


def test_merge_continues_from_restored_version(spark, output):
    table = MergeTable(spark, output, COUNT_SCHEMA, sum_per_name)
    table.merge(create_df(spark, COUNT_SCHEMA, [("a", 1), ("b", 1)]))
    table.merge(create_df(spark, COUNT_SCHEMA, [("a", 10)]))
    table.restore(0)
    before_df, after_df = table.around(
        table.merge(create_df(spark, COUNT_SCHEMA, [("a", 100), ("c", 1)])), ["name"]
    )
    assert (collect_sorted(before_df), collect_sorted(after_df)) == (
        [("a", 1)],
        [("a", 101), ("c", 1)],
    )
    assert collect_sorted(table.history()) == [("a", 1), ("a", 100), ("b", 1), ("c", 1)]
    with pytest.raises(LookupError):
        table.restore(9)
