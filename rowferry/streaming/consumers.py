"""Jobs that write change feed records to append-only tables with exactly-once semantics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.text import join_names
from rowferry.operators.envelopes import parse_headers
from rowferry.operators.latest import latest
from rowferry.operators.records import select_bodies
from rowferry.operators.routing import route
from rowferry.sinks.tables import MergeTable, RecordTable
from rowferry.sizes import collect_bounded
from rowferry.sources.inputs import Inputs, Locations
from rowferry.sources.schemas import (
    ARRIVAL_ORDER,
    COMMIT_ORDER,
    POSITION_COLUMNS,
    RECORD_SCHEMA,
)
from rowferry.streaming.rule_state import RuleWatcher
from rowferry.streaming.runner import StreamOptions, run_stream
from rowferry.workspace import cached


class RouteFanOut:
    """Appends each envelope's projected payload to its sink's partition, using the rule in effect at arrival time."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        read_rule_changes: Callable[[], DataFrame],
    ):
        schema = f"{RECORD_SCHEMA}, sink_table STRING, rule_seq BIGINT, pk STRING, payload MAP<STRING, STRING>"
        self.routed = RecordTable(
            spark, f"{output}/routed", schema, folder_by="sink_table", gather=True
        )
        self._rules = RuleWatcher(read_rule_changes, output, self.routed.last_arrival)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        self.routed.append(
            route(batch_df, self._rules.versions(), "seq AS rule_seq"), token
        )


def route_stream(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Route the change feed to one append-only partition per sink, using the rules in effect at each record's arrival.

    Envelopes that match no valid rule are permanently dropped. Returns each routed envelope's sink,
    rule `seq`, primary key (if any) and retained column names.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "route_stream")
    fan_out = RouteFanOut(spark, output, partial(inputs.read, "rule_changes"))
    run_stream(
        select_bodies(inputs.stream("change_feed")),
        fan_out.apply,
        options.under(output),
    )
    kept_columns = join_names(F.map_keys("payload")).alias("kept_columns")
    return fan_out.routed.read().select(
        *POSITION_COLUMNS, "sink_table", "rule_seq", "pk", kept_columns
    )


def _max_offset_per_shard(positions: DataFrame) -> DataFrame:
    return positions.groupBy("shard").agg(F.max("next_offset").alias("next_offset"))


class ConsumerGroupOffsets(MergeTable):
    """Tracks a consumer group's next offset to read for each shard.

    `read_commits` is called only on the first run. The group's latest committed offsets become version 0
    and remain the stream's `start` offsets. After that, the checkpoint determines where reading resumes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        read_commits: Callable[[], DataFrame],
        group: str,
    ):
        super().__init__(
            spark,
            f"{output}/positions",
            "shard BIGINT, next_offset BIGINT",
            _max_offset_per_shard,
        )
        if self.log.head() is None:
            self.start_from(
                latest(
                    read_commits().filter(F.col("group_name") == group),
                    ["shard"],
                    COMMIT_ORDER,
                )
            )
        self.start: dict[int, int] = dict(
            collect_bounded(self.read_commit(self.log.get(0)), "shards")
        )


class ConsumerGroupReader:
    """Appends records from the group's start offsets onward to `consumed`, and advances the offsets in `positions`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        read_commits: Callable[[], DataFrame],
        group: str,
    ):
        schema = f"{RECORD_SCHEMA}, source_table STRING, change_type STRING"
        self.consumed = RecordTable(spark, f"{output}/consumed", schema)
        self.positions = ConsumerGroupOffsets(spark, output, read_commits, group)

    def apply(self, batch_df: DataFrame, token: str) -> None:
        columns = (
            *ARRIVAL_ORDER,
            "source_table",
            "change_type",
            "body IS NOT NULL AS has_body",
        )
        with cached(parse_headers(batch_df).selectExpr(*columns)) as parsed_df:
            self.consumed.append(parsed_df.filter("has_body"), token)
            self.positions.merge(
                parsed_df.selectExpr("shard", "log_offset + 1 AS next_offset"), token
            )


def change_table_resume(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
    group: str = "dim_loader",
) -> DataFrame:
    """Resume the change feed from a consumer group's committed offsets, and record the new offsets.

    Shards with no committed offset are read from the beginning. Returns the consumed records
    with their source table and change type.
    """
    inputs = Inputs(spark, data)
    output = options.output_folder(spark, output, "change_table_resume")
    reader = ConsumerGroupReader(
        spark, output, partial(inputs.read, "offset_commits"), group
    )
    unread_df = inputs.stream("change_feed", reader.positions.start).drop("msg_key")
    run_stream(unread_df, reader.apply, options.under(output))
    return reader.consumed.read()
