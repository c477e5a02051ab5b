"""Tracking of routing rule changes for streaming jobs."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.latest import latest
from rowferry.operators.rules import (
    CHANGE_ORDER,
    parse_rule_changes,
    build_rule_versions,
)
from rowferry.sinks.tables import MergeTable, RecordTable
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import RULE_FIELDS, RULE_SCHEMA, SCHEMAS
from rowferry.streaming.runner import StreamOptions, run_stream
from rowferry.workspace import materialize, run_concurrently

_log = logging.getLogger(__name__)


class RuleJournal:
    """Records each rule put and delete, with the job's high-water mark in the feed when it was first seen.

    A change timestamped at or before that mark is late: some records were already processed under the
    previous rule, or no rule, and only a backfill can correct them.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = "seq BIGINT, arrived_at TIMESTAMP, action STRING, source_table STRING, applied_until TIMESTAMP"
        self._entries = RecordTable(
            spark, f"{output}/rule_journal", schema, position=["seq"]
        )

    @staticmethod
    def _late(entries: DataFrame) -> DataFrame:
        backfill_range = (
            "arrived_at AS backfill_from",
            "applied_until AS backfill_until",
        )
        return entries.filter("arrived_at <= applied_until").selectExpr(
            "seq", "action", "source_table", *backfill_range
        )

    def note(self, changes: DataFrame, last_arrival: int | None) -> None:
        """Append unseen `changes` to the journal and log a warning if any are late."""
        applied_until = F.timestamp_micros(F.lit(last_arrival).cast("bigint"))
        actions = (
            parse_rule_changes(changes)
            .filter("action IS NOT NULL")
            .withColumn("applied_until", applied_until)
        )
        commit = self._entries.append(actions)
        if last_arrival is not None and (
            late_count := self._late(self._entries.added_by(commit)).count()
        ):
            _log.warning(
                "%d rule changes are dated before records already applied; see late_rule_changes",
                late_count,
            )

    def late_changes(self) -> DataFrame:
        """Return the late rule changes, each with the arrival-time range to backfill for its source table."""
        return self._late(self._entries.read())


class RuleWatcher:
    """Provides a running job with the up-to-date version history of all rules.

    A stream-static join never picks up files added later, and a stream-stream join would reroute
    old records. Instead, each batch polls the rule changelog through `read_changes`, and the versions are
    rebuilt only if it has grown. Each rebuild runs `prepare` on them once and records the changes in the
    `RuleJournal` at `output`, with the high-water mark returned by `last_arrival`.
    """

    def __init__(
        self,
        read_changes: Callable[[], DataFrame],
        output: str,
        last_arrival: Callable[[], int | None],
        prepare: Callable[[DataFrame], DataFrame] = lambda versions: versions,
    ):
        self._read_changes = read_changes
        self._output = output
        self._last_arrival = last_arrival
        self._prepare = prepare
        self._extent = self._versions = None

    def versions(self) -> DataFrame:
        changes = self._read_changes()
        changelog_stats = changes.selectExpr("count(*)", "max(seq)").first()
        if changelog_stats != self._extent:
            spark = changes.sparkSession
            tasks = [
                lambda: self._prepare(
                    materialize(build_rule_versions(changes), lasting=True)
                ),
                partial(
                    RuleJournal(spark, self._output).note, changes, self._last_arrival()
                ),
            ]
            self._versions, self._extent = (
                run_concurrently(spark, tasks)[0],
                changelog_stats,
            )
        return self._versions


def late_rule_changes(spark: SparkSession, store: str) -> DataFrame:
    """List rule changes received after the records they affect, with the arrival-time range to backfill."""
    return RuleJournal(spark, store).late_changes()


class RuleTable:
    """Persists the current rule for each source table. Malformed changes go to `quarantine`."""

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{RULE_SCHEMA}, seq BIGINT, arrived_at TIMESTAMP, action STRING"
        get_latest_actions = partial(latest, keys=["source_table"], order=CHANGE_ORDER)
        self._last_actions = MergeTable(
            spark, f"{output}/rules", schema, get_latest_actions
        )
        self.quarantine = RecordTable(
            spark, f"{output}/quarantine", SCHEMAS["rule_changes"], position=["seq"]
        )

    def apply(self, parsed_changes: DataFrame, token: str) -> None:
        write_tasks = [
            partial(
                self._last_actions.merge,
                parsed_changes.filter("action IS NOT NULL"),
                token,
            ),
            partial(
                self.quarantine.append,
                parsed_changes.filter("action IS NULL AND body IS NOT NULL"),
                token,
            ),
        ]
        run_concurrently(parsed_changes.sparkSession, write_tasks)

    def read(self) -> DataFrame:
        return (
            self._last_actions.read()
            .filter("action = 'put'")
            .select(*RULE_FIELDS, "seq")
        )


def rule_sync_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sync a persisted rule table from the stream of rule changes.

    Returns the latest rule for each source table as received, valid or not, with the `seq` of its put.
    """
    output = options.output_folder(spark, output, "rule_sync_stream")
    rules = RuleTable(spark, output)
    run_stream(
        parse_rule_changes(Inputs(spark, data).stream("rule_changes")),
        rules.apply,
        options.under(output),
    )
    return rules.read()
