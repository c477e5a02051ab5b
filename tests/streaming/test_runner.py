import pytest
from pyspark.errors import StreamingQueryException

from rowferry.jobs import STREAMING_JOBS
from rowferry.sources.inputs import Inputs
from rowferry.streaming.live import dim_sync_live
from rowferry.streaming.recovery import recovery_drill
from rowferry.streaming.runner import StreamOptions, run_stream
from tests.builders import record


@pytest.fixture
def three_batches(spark, folder):
    for offset in range(3):
        folder.add("change_feed", [record(offset, "body")])
    return Inputs(spark, folder.file_by_file()).stream("change_feed")


def test_run_stream_requires_checkpoint_location(three_batches):
    with pytest.raises(ValueError, match="checkpoint"):
        run_stream(three_batches, print, StreamOptions())


@pytest.mark.parametrize(
    "job", [job for job in STREAMING_JOBS if job is not dim_sync_live]
)
def test_follow_mode_requires_checkpoint_location(spark, folder, job):
    with pytest.raises(ValueError, match="checkpoint"):
        job(spark, folder.path, None, StreamOptions(follow=True))


def test_recovery_drill_requires_checkpoint_location(spark, folder):
    with pytest.raises(ValueError, match="checkpoint"):
        recovery_drill(spark, folder.path, None)


def test_stopped_stream_resumes_without_reprocessing_batches(
    spark, three_batches, output
):
    offsets = []

    def capture_offset(batch_df, token):
        offsets.append(batch_df.first().log_offset)

    run_stream(three_batches, capture_offset, StreamOptions(output, max_batches=2))
    assert offsets == [0, 1]
    run_stream(three_batches, capture_offset, StreamOptions(output))
    run_stream(three_batches, capture_offset, StreamOptions(output))
    assert offsets == [0, 1, 2]
    assert not spark.streams.active


def test_failed_batch_is_retried_three_times_with_same_token(three_batches, output):
    tokens = []

    def fail_batch(batch_df, token):
        tokens.append(token)
        raise OSError("the store is down")

    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_stream(
            three_batches, fail_batch, StreamOptions(output, restart_delay_seconds=0)
        )
    assert tokens == [tokens[0]] * 4


def test_batch_tokens_are_unique_across_checkpoints(three_batches, output):
    tokens = set()
    for checkpoint in ("first", "second"):
        run_stream(
            three_batches,
            lambda batch_df, token: tokens.add(token),
            StreamOptions(f"{output}/{checkpoint}"),
        )
    assert len(tokens) == 6
