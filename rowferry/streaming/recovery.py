"""Recovery drill for verifying, on your own storage, that the streaming upsert recovers from a stop and a crash."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.records import select_bodies
from rowferry.operators.routing import writes
from rowferry.operators.rules import snapshot_rules
from rowferry.sinks.store import DimensionStore
from rowferry.sinks.tables import RecordTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import ARRIVAL_ORDER, RECORD_SCHEMA, ROW_KEY_COLUMNS
from rowferry.streaming.runner import BatchHandler, StreamOptions, run_stream
from rowferry.workspace import materialize


class JournaledUpsert:
    """Journals each new write, then upserts exactly the journaled writes.

    Upserts are idempotent, so a duplicate write would be invisible in the tables. It would show up in
    the journal, which makes exactly-once delivery verifiable.
    """

    def __init__(self, spark: SparkSession, output: str, rules: DataFrame):
        schema = f"{RECORD_SCHEMA}, sink_table STRING, pk STRING, payload MAP<STRING, STRING>"
        self.journal = RecordTable(spark, f"{output}/journal", schema)
        self.store = DimensionStore(spark, output)
        self.rules = rules

    def apply(self, records: DataFrame, token: str) -> None:
        commit = self.journal.append(writes(records, self.rules), token)
        self.store.upsert(self.journal.added_by(commit), token)

    def read(self) -> DataFrame:
        """Return the write count, non-null cell count and last write position for each stored row."""
        write_counts = (
            self.journal.read()
            .groupBy(*ROW_KEY_COLUMNS)
            .agg(F.count("*").alias("writes"))
        )
        cells_by_row = self.store.cells().groupBy(*ROW_KEY_COLUMNS)
        row_stats = cells_by_row.agg(
            F.count("val").alias("filled_cells"),
            F.max(F.struct(*ARRIVAL_ORDER)).alias("last"),
        )
        return row_stats.join(write_counts, list(ROW_KEY_COLUMNS)).select(
            *ROW_KEY_COLUMNS, "writes", "filled_cells", "last.shard", "last.log_offset"
        )


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a recovery drill."""


def fail_first_batch(apply_batch: BatchHandler) -> BatchHandler:
    """Wrap `apply_batch` so the first batch fails after writing but before its progress is checkpointed."""
    has_crashed = False

    def apply_then_crash(records: DataFrame, token: str) -> None:
        nonlocal has_crashed
        apply_batch(records, token)
        if not has_crashed:
            has_crashed = True
            raise InjectedFailure(f"after batch {token}")

    return apply_then_crash


def recovery_drill(
    spark: SparkSession,
    data: Locations,
    output: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the feed with one stop and one injected crash, and count the writes applied to each stored row.

    The stream stops after the first batch and crashes in the second, so the feed must span multiple batches.
    The resumed run relies only on the state persisted by the first run, so
    the job requires a location for its tables and checkpoint.
    """
    if not output:
        raise ValueError(
            "recovery_drill needs an output folder, in which its checkpoint lies unless it has its own"
        )
    inputs = Inputs(spark, data)
    feed = select_bodies(inputs.stream("change_feed"))
    rules = materialize(snapshot_rules(inputs.read("route_rules")))
    run_stream(
        feed,
        JournaledUpsert(spark, output, rules).apply,
        replace(options.under(output), max_batches=1),
    )
    resumed_job = JournaledUpsert(spark, output, rules)
    run_stream(feed, fail_first_batch(resumed_job.apply), options.under(output))
    return resumed_job.read()
