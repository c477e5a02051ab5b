"""Quarantine records that can't be applied, so that they are never silently dropped."""

import logging
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.sinks.tables import RecordTable
from rowferry.sizes import collect_bounded
from rowferry.sources.schemas import ARRIVAL_ORDER, RECORD_SCHEMA, ROW_KEY_COLUMNS
from rowferry.workspace import cached, run_concurrently

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


class Quarantine(RecordTable):
    """Rejected feed records with their original body, deduplicated and partitioned by `reason`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{RECORD_SCHEMA}, reason STRING, body STRING",
            folder_by="reason",
            gather=True,
        )

    def sift(
        self,
        records: DataFrame,
        write_fn: Callable[[DataFrame, int | None], Result],
        token: str | None = None,
    ) -> Result:
        """Quarantine `records` that have a rejection reason, pass valid writes to `write_fn` and return its result.

        `write_fn` also receives the latest arrival time across all records, in epoch microseconds. The records
        are cached and counted first, so the feed is parsed only once for both outputs.
        """
        outcomes = records.selectExpr(
            *ARRIVAL_ORDER,
            *ROW_KEY_COLUMNS,
            "source_db",
            "change_type",
            "ts",
            "payload",
            "reason",
            "nvl2(reason, body, NULL) AS body",
        )
        agg_exprs = F.expr("count(coalesce(reason, sink_table))"), F.expr(
            "unix_micros(max(arrived_at))"
        )
        with cached(outcomes):
            reason_stats = collect_bounded(
                outcomes.groupBy("reason").agg(*agg_exprs), "reasons"
            )
            rejected_counts = {reason: count for reason, count, _ in reason_stats}
            accepted_count = rejected_counts.pop(None, 0)
            last_arrival = max(
                (arrival for _, _, arrival in reason_stats), default=None
            )
            _log.info(
                "%d rows to write; set aside in %s: %s",
                accepted_count,
                self.path,
                rejected_counts or "none",
            )
            actions = [
                partial(
                    write_fn,
                    outcomes.filter("reason IS NULL AND sink_table IS NOT NULL"),
                    last_arrival,
                )
            ]
            if rejected_counts:
                actions.append(
                    partial(self.append, outcomes.filter("reason IS NOT NULL"), token)
                )
            return run_concurrently(records.sparkSession, actions)[0]
