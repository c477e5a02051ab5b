"""Streaming job runner with checkpointing, graceful stops between batches, and restarts on failure."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowferry.workspace import new_workspace_dir, scratch_scope

_log = logging.getLogger(__name__)

# Takes a micro-batch and its idempotency token. A batch replayed after a failure has the same token.
BatchHandler = Callable[[DataFrame, str], object]

# Failures older than this don't count toward a stream's restart limit.
RESTART_WINDOW = timedelta(days=30)
_MIN_IDLE_SECONDS = 0.1


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, checkpoint and restart settings for a stream.

    By default a stream processes all available input and exits. With `follow` it keeps running, with a batch and
    a `checkpoint` every `interval_seconds`. `max_batches` stops it early, leaving the remaining input for the
    next run. A failed stream is restarted at most `max_restarts` times in 30 days.
    """

    checkpoint: str | None = None
    follow: bool = False
    interval_seconds: float = 5
    max_batches: int | None = None
    max_restarts: int = 3
    restart_delay_seconds: float = 3

    def output_folder(
        self, spark: SparkSession, output: str | None, job_name: str
    ) -> str:
        """Return `output`, or a new scratch directory for a one-off stream that never needs to resume."""
        if not output and (
            self.follow or self.checkpoint or self.max_batches is not None
        ):
            raise ValueError(
                f"{job_name} needs an output folder, or a restart would lose its checkpoint or its rows"
            )
        return output or new_workspace_dir(spark, job_name)

    def under(self, output: str) -> Self:
        """Return a copy of these options with the checkpoint defaulting to a subdirectory of `output`."""
        return replace(self, checkpoint=self.checkpoint or f"{output}/checkpoint")

    def trigger(self) -> dict:
        return (
            {"processingTime": f"{self.interval_seconds} seconds"}
            if self.follow
            else {"availableNow": True}
        )


class _BatchLimitReached(Exception):
    """Stops a query before a batch is applied, so the batch isn't committed to the checkpoint."""


class _BatchDispatcher:
    """Passes each batch and its idempotency token to a handler, until `limit` batches have been applied."""

    def __init__(self, apply_batch: BatchHandler, limit: int | None):
        self.apply_batch = apply_batch
        self.remaining = limit
        self.has_stopped = False
        self._turn = threading.Lock()
        self._was_idle = True

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        if self.remaining == 0:
            self.has_stopped = True
            raise _BatchLimitReached
        # The query ID is stored in the checkpoint, so batches from a new checkpoint aren't mistaken for replays.
        query_id = records.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        with self._turn, scratch_scope(records.sparkSession):
            self._was_idle = False
            self.apply_batch(records, f"{query_id}/{batch_id}")
        _log.info("applied batch %d in %.1f s", batch_id, time.monotonic() - start_time)
        if self.remaining:
            self.remaining -= 1

    def if_idle(self, spark: SparkSession, callback: Callable[[], object]) -> None:
        """Run `callback` if no batch has arrived since the last call. It never runs concurrently with a batch."""
        with self._turn, scratch_scope(spark):
            if self._was_idle:
                callback()
            self._was_idle = True


def _await_query(
    query: StreamingQuery, on_poll: Callable[[], None], options: StreamOptions
) -> None:
    while options.follow and not query.awaitTermination(
        max(options.interval_seconds, _MIN_IDLE_SECONDS)
    ):
        on_poll()
    query.awaitTermination()
    on_poll()


def run_stream(
    source: DataFrame,
    apply_batch: BatchHandler,
    options: StreamOptions,
    on_idle: Callable[[], object] = lambda: None,
) -> bool:
    """Process `source` with `apply_batch`, resuming from the checkpoint. A handler error fails the batch.

    `on_idle` is called for each interval, or entire run, that has no batch. Returns False if
    `max_batches` left input unprocessed.
    """
    if not options.checkpoint:
        raise ValueError(
            "a stream needs a checkpoint location, or a restart would lose or repeat records"
        )
    dispatcher = _BatchDispatcher(apply_batch, options.max_batches)
    writer = source.writeStream.foreachBatch(dispatcher).trigger(**options.trigger())
    failure_times: list[float] = []
    while True:
        query = writer.start(checkpointLocation=options.checkpoint)
        try:
            _await_query(
                query, lambda: dispatcher.if_idle(source.sparkSession, on_idle), options
            )
            return True
        except (PySparkException, Py4JJavaError):
            if dispatcher.has_stopped:
                return False
            now = time.monotonic()
            failure_times = [
                ts for ts in failure_times if now - ts < RESTART_WINDOW.total_seconds()
            ] + [now]
            if len(failure_times) > options.max_restarts:
                raise
        finally:
            query.stop()
        _log.warning(
            "stream at %s failed; restart %d of %d",
            options.checkpoint,
            len(failure_times),
            options.max_restarts,
        )
        time.sleep(options.restart_delay_seconds)
