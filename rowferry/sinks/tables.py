"""Parquet tables with idempotent batch writes, so a replayed batch is never applied twice.

Plain Parquet supports neither ``MERGE INTO`` nor transactions. These classes provide the subset of
both that the jobs need; all reads, merges and writes use standard DataFrame operations.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.files import Location
from rowferry.functions.times import epoch_hour
from rowferry.operators.joins import semi_join
from rowferry.operators.records import (
    Span,
    get_arrival_span,
    drop_redeliveries,
    get_hourly_spans,
)
from rowferry.sinks.commits import Commit, CommitLog, is_replay, new_load_id
from rowferry.sinks.folders import (
    partition_dir_name,
    repartition_if_small,
    partition_filter,
    with_partition_column,
)
from rowferry.sizes import (
    UNKNOWN_BYTES,
    collect_bounded,
    estimate_input_bytes,
    is_small,
)
from rowferry.sources.schemas import POSITION_COLUMNS
from rowferry.workspace import cached, materialize

# With a lookup key, each load is split into a power-of-two number of buckets, roughly one per BUCKET_BYTES of input.
BUCKET_BYTES = 32 << 20
MIN_BUCKETS = 16
MAX_BUCKETS = 1 << 16
# Placeholder partition value for a load that hasn't been partitioned by hour yet.
_DEFAULT_HOUR_PARTITION = "any"

Reducer = Callable[[DataFrame], DataFrame]


class _Table:
    """Base class that writes, scans and compacts loads.

    With `folder_by`, each value of that column gets a ``part=`` partition. Set `gather` if the column has
    high cardinality. Every `fan_in` loads of the same generation are compacted into one, so the number of
    loads listed in a version's commit marker grows only logarithmically with the number of batches.
    """

    _LEVELS: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        folder_by: str | None = None,
        gather: bool = False,
        fan_in: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.folder_by = folder_by
        self.gather = gather
        self.fan_in = fan_in
        self.log = CommitLog(spark, path)
        self._fields = StructType.fromDDL(schema)
        self._columns = self._fields.names
        self._levels = [level for level in self._LEVELS if folder_by or level != "part"]
        self._root = Location(spark, path)

    def _pattern(self, load: str, **filters: Collection) -> str:
        """Build a glob for the leaf partitions of `load`, limited to the values in `filters` for the given levels."""
        globs = {"load": load} | {
            level: f"{{{','.join(map(str, values))}}}"
            for level, values in filters.items()
        }
        return "/".join(f"{level}={globs.get(level, '*')}" for level in self._levels)

    def _labelled(self, rows: DataFrame, **partition_exprs: Column) -> DataFrame:
        rows = with_partition_column(rows, self.folder_by) if self.folder_by else rows
        return rows.withColumns(partition_exprs).selectExpr(
            *self._columns, *self._levels
        )

    def _save(self, rows: DataFrame, gather: bool, **partition_exprs: Column) -> None:
        output_df = self._labelled(rows, **partition_exprs)
        if gather:
            output_df = repartition_if_small(output_df, self._levels)
        output_df.write.mode("append").partitionBy(*self._levels).parquet(self.path)

    def _unless_empty(self, load: str) -> list[str]:
        return [load] if self._root.has_match(self._pattern(load)) else []

    def _write_load(
        self, rows: DataFrame, gather: bool, **partition_exprs: Column
    ) -> list[str]:
        """Write `rows` as an uncommitted load. Return its ID in a list, or an empty list if no rows were written."""
        load = new_load_id()
        self._save(rows, gather, load=F.lit(load), **partition_exprs)
        return self._unless_empty(load)

    def _write_compacted(self, rows: DataFrame) -> list[str]:
        return self._write_load(rows, gather=True)

    def _commit(
        self,
        head: Commit | None,
        added_loads: list[str],
        token: str | None = None,
        **notes,
    ) -> Commit:
        previous_loads, previous_notes = (head.loads, head.notes) if head else ({}, {})
        loads = self._compacted(previous_loads | dict.fromkeys(added_loads, 0))
        return self.log.publish_after(
            head, added_loads, token=token, loads=loads, notes=previous_notes | notes
        )

    def _compacted(self, loads: dict[str, int], generation: int = 0) -> dict[str, int]:
        candidates = [load for load in loads if loads[load] == generation]
        if len(candidates) < self.fan_in:
            return loads
        compacted_loads = self._write_compacted(self._scan(candidates))
        remaining_loads = {
            load: loads[load] for load in loads if load not in candidates
        }
        return self._compacted(
            remaining_loads | dict.fromkeys(compacted_loads, generation + 1),
            generation + 1,
        )

    def _read_folders(self, paths: Sequence[str], only: str | None = None) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self._fields
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(
            ", ".join([self.schema, *(f"{level} STRING" for level in self._levels)])
        )
        df = reader.option("basePath", self.path).parquet(*paths)
        if only is not None:
            df = df.filter(partition_filter(self.folder_by, only))
        return df.drop(*self._levels)

    def _load_pattern(self, load: str) -> str:
        return f"part=*/load={load}" if self._levels[0] == "part" else f"load={load}"

    def _scan(self, loads: Collection[str], only: str | None = None) -> DataFrame:
        """Read `loads`, optionally pruned to the partition where the `folder_by` column equals `only`."""
        patterns = [self._load_pattern(load) for load in loads]
        if len(patterns) != 1:
            return self._read_folders(
                [f"{self.path}/{pattern}" for pattern in patterns], only
            )
        # Expand a single glob here, because Spark first treats it as a directory and logs a stack trace.
        if not (paths := self._root.paths(patterns[0])):
            raise FileNotFoundError(f"{self.path} no longer holds {patterns[0]}")
        return self._read_folders(paths, only)

    def added_by(self, commit: Commit) -> DataFrame:
        """Return the rows added by `commit`."""
        return self._scan(commit.added)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List load directories unreferenced by the last `keep_versions` versions, including in-progress writes."""
        if keep_versions < 1:
            raise ValueError("at least the current version must be kept")
        referenced = {
            load
            for commit in self.log.latest(keep_versions)
            for load in (*commit.loads, *commit.added)
        }
        paths = self._root.paths(self._load_pattern("*"))
        return sorted(
            path for path in paths if path.rpartition("load=")[2] not in referenced
        )


class AppendTable(_Table):
    """An append-only table, partitioned by the `folder_by` column."""

    _LEVELS = ("part", "load")

    def append(self, rows: DataFrame, token: str | None = None) -> Commit:
        """Append `rows`, skipping the write if the latest commit came from the batch identified by `token`."""
        head = self.log.head()
        if is_replay(head, token):
            return head
        added_loads, notes = self._write_new(rows, head)
        return self._commit(head, added_loads, token, **notes)

    def _write_new(
        self, rows: DataFrame, head: Commit | None
    ) -> tuple[list[str], dict]:
        """Write the rows to add on top of `head`, and return the new load IDs and their commit metadata."""
        return self._write_load(rows, self.gather), {}

    def read(self, only: str | None = None) -> DataFrame:
        """Read all committed rows, or just those where the `folder_by` column equals `only`."""
        head = self.log.head()
        return self._scan(head.loads if head else [], only)


def _get_load_time_ranges(commit: Commit | None) -> dict[str, Span]:
    """Return the min and max arrival time per load. A newly compacted load spans the loads it replaces."""
    if commit is None:
        return {}
    spans = commit.notes["spans"]
    replaced_bounds = [
        bound
        for load, span in spans.items()
        if load not in commit.loads
        for bound in span
    ]
    return {
        load: spans.get(load) or (min(replaced_bounds), max(replaced_bounds))
        for load in commit.loads
    }


class RecordTable(AppendTable):
    """An append-only table that deduplicates log records, no matter how often or how late they are redelivered.

    A redelivered row has the same `arrived_at` as the original. The latest commit marker stores each load's
    time range, and compaction partitions rows by hour. A batch is therefore checked only against the hour
    partitions it overlaps: none while the feed arrives in order, and one for a late row of any age. This
    gives exact deduplication without a watermark or unbounded executor state.
    """

    _LEVELS = ("part", "load", "hour")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        position: Sequence[str] = POSITION_COLUMNS,
        **layout,
    ):
        super().__init__(spark, path, schema, **layout)
        self.position = list(position)

    def last_arrival(self) -> int | None:
        """Return the maximum `arrived_at`, in microseconds since the Unix epoch."""
        return max(
            (end for _, end in _get_load_time_ranges(self.log.head()).values()),
            default=None,
        )

    def _write_compacted(self, rows: DataFrame) -> list[str]:
        return self._write_load(rows, gather=True, hour=epoch_hour(F.col("arrived_at")))

    def _write_new(
        self, rows: DataFrame, head: Commit | None
    ) -> tuple[list[str], dict]:
        deduped_df = drop_redeliveries(rows.selectExpr(*self._columns), self.position)
        spans = _get_load_time_ranges(head)
        if spans:
            with cached(deduped_df):
                new_df = deduped_df.join(
                    self._around(get_hourly_spans(deduped_df), spans),
                    self.position,
                    "left_anti",
                )
                added_loads = self._write_load(
                    new_df, self.gather, hour=F.lit(_DEFAULT_HOUR_PARTITION)
                )
        else:
            added_loads = self._write_load(
                deduped_df, self.gather, hour=F.lit(_DEFAULT_HOUR_PARTITION)
            )
        return added_loads, {
            "spans": spans
            | {load: get_arrival_span(self._scan(added_loads)) for load in added_loads}
        }

    def _around(
        self, hour_spans: Mapping[int, Span], load_spans: Mapping[str, Span]
    ) -> DataFrame:
        """Read the partitions of each load that may overlap a time range in `hour_spans`."""
        paths = []
        for load, (min_ts, max_ts) in load_spans.items():
            if hours := [
                hour
                for hour, (start, end) in hour_spans.items()
                if start <= max_ts and min_ts <= end
            ]:
                paths += self._root.paths(
                    self._pattern(load, hour=[_DEFAULT_HOUR_PARTITION, *hours])
                )
        return self._read_folders(paths)


def _bucket_count(load: str) -> int:
    return int(load.partition("_")[2] or 1)


class MergeTable(_Table):
    """A keyed merge-on-read table whose merge cost scales with batch size rather than table size.

    `fold` reduces rows to one per key and must be associative and commutative, like last-write-wins
    or a sum. A merge writes only the reduced batch; reads and compactions reduce across loads.

    With a `lookup_key`, rows are hash-partitioned into ``bucket=`` directories and sorted by that key,
    so key lookups scan only the matching buckets.
    """

    _LEVELS = ("load", "part", "bucket")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Reducer,
        lookup_key: Sequence[str] = (),
        **layout,
    ):
        super().__init__(spark, path, schema, **layout)
        self.fold, self.lookup_key = fold, lookup_key

    def _folded(self, rows: DataFrame) -> DataFrame:
        return self.fold(rows.selectExpr(*self._columns)).selectExpr(*self._columns)

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.lookup_key), F.lit(num_buckets))

    def _write_keyed(self, rows: DataFrame, gather: bool) -> list[str]:
        if not self.lookup_key:
            return self._write_load(rows, gather, bucket=F.lit(0))
        input_bytes = estimate_input_bytes(rows)
        cores = self.spark.sparkContext.defaultParallelism
        target_count = (
            input_bytes // BUCKET_BYTES if input_bytes < UNKNOWN_BYTES else cores
        )
        num_buckets = min(max(1 << target_count.bit_length(), MIN_BUCKETS), MAX_BUCKETS)
        load = f"{new_load_id()}_{num_buckets}"
        levels = self._levels[1:]
        df = self._labelled(
            rows, load=F.lit(load), bucket=self._bucket(num_buckets)
        ).drop("load")
        sorted_df = df.repartition(
            max(target_count, cores), *levels
        ).sortWithinPartitions(*levels, *self.lookup_key)
        sorted_df.write.partitionBy(*levels).parquet(f"{self.path}/load={load}")
        return self._unless_empty(load)

    def _write_compacted(self, rows: DataFrame) -> list[str]:
        return self._write_keyed(self._folded(rows), self.gather)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize version 0 from `rows`, which must be unique by key. No-op if the table already has a version."""
        if self.log.head() is None:
            self._commit(None, self._write_keyed(rows, gather=False))

    def merge(self, rows: DataFrame, token: str | None = None, **notes) -> Commit:
        """Merge `rows`, skipping the write if the latest commit came from the batch identified by `token`.

        `notes` are stored as commit metadata and carried forward to later commits until overwritten.
        """
        head = self.log.head()
        if is_replay(head, token):
            return head
        return self._commit(
            head, self._write_keyed(self._folded(rows), self.gather), token, **notes
        )

    def merge_in_steps(
        self,
        reduced_df: DataFrame,
        step: str,
        get_notes: Callable[[str], dict],
        after: int | None = None,
    ) -> None:
        """Commit one version per value of the `step` column, in lexicographic order, from a single write.

        `reduced_df` must have one row per step and key. `get_notes` returns the commit metadata for a step value.
        With `after`, the commits build on that earlier version instead of the current one.
        """
        prefix = f"{new_load_id()}-"
        if not is_small(reduced_df):
            # Steps multiply the partition count. Rebalancing limits small files and still splits large partitions.
            reduced_df = reduced_df.hint("rebalance", step, self.folder_by or step)
        self._save(
            reduced_df,
            self.gather,
            load=F.concat(F.lit(prefix), F.col(step).cast("string")),
            bucket=F.lit(0),
        )
        head = self.log.head() if after is None else self.restore(after)
        for dir_name in sorted(self._root.names(f"load={prefix}*")):
            load = dir_name.removeprefix("load=")
            head = self._commit(head, [load], **get_notes(load.removeprefix(prefix)))

    def _scan_for(
        self, keys: DataFrame, loads: Collection[str], only: str | None
    ) -> DataFrame:
        """Read `loads`, pruning to the buckets that may contain `keys` where possible."""
        max_count = max(map(_bucket_count, loads))
        if (
            max_count == 1
            or not self.lookup_key
            or not set(self.lookup_key) <= set(keys.columns)
        ):
            return self._scan(loads, only)
        buckets = [
            row[0]
            for row in collect_bounded(
                keys.select(self._bucket(max_count)).distinct(), "buckets", max_count
            )
        ]
        if len(buckets) == max_count:
            return self._scan(loads, only)
        part_filter = {} if only is None else {"part": [partition_dir_name(only)]}
        buckets_by_load = {
            load: {bucket % _bucket_count(load) for bucket in buckets}
            for load in loads
            if buckets
        }
        patterns = (
            self._pattern(load, bucket=ids, **part_filter)
            for load, ids in buckets_by_load.items()
        )
        return self._read_folders(
            [path for pattern in patterns for path in self._root.paths(pattern)], only
        )

    def read_commit(
        self,
        commit: Commit | None,
        only: str | None = None,
        keys: DataFrame | None = None,
        among: str | None = None,
    ) -> DataFrame:
        """Read the table snapshot as of `commit`.

        To scan and reduce less data, pass a partition value as `only`, the `keys` to look up, or a SQL
        predicate as `among`. The predicate runs before the reduce, so it must match all rows that affect the result.
        """
        loads = commit.loads if commit else {}
        is_key_lookup = bool(loads) and keys is not None
        df = (
            self._scan_for(keys, loads, only)
            if is_key_lookup
            else self._scan(loads, only)
        )
        if among:
            df = df.filter(among)
        if is_key_lookup:
            df = semi_join(df, keys)
        return self._folded(df) if len(loads) > 1 else df

    def read(self, only: str | None = None) -> DataFrame:
        """Read the current row for each key, or just those where the `folder_by` column equals `only`."""
        return self.read_commit(self.log.head(), only)

    def around(
        self, commit: Commit, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the rows affected by `commit`, matched on the `keys` columns.

        The before image is materialized, so earlier loads are scanned once even if the results are reused.
        """
        added_df = self.added_by(commit)
        if commit.parent is None or not commit.added:
            return self._scan([]), added_df
        before_df = materialize(
            self.read_commit(self.log.parent(commit), keys=added_df.select(*keys))
        )
        return before_df, self._folded(before_df.unionByName(added_df))

    def history(self) -> DataFrame:
        """Return the rows added by each commit in the current version's lineage, without reducing across commits."""
        return self._scan(
            [load for commit in self.log.lineage() for load in commit.added]
        )

    def restore(self, version: int) -> Commit:
        """Restore an earlier version by committing it as a new version, without copying data."""
        target = self.log.get(version)
        return self.log.publish(
            Commit(
                self.log.next_version(),
                version,
                [],
                loads=target.loads,
                notes=target.notes,
            )
        )
