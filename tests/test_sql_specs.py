"""Every job against the SQL statement beside it, which DuckDB evaluates.

Jobs on tiny inputs leave most cores idle, so each fixture runs its jobs side by side. The tests then
report the outcome of each.
"""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from inspect import signature

import pytest

from rowferry.jobs import BATCH_JOBS, STREAMING_JOBS
from rowferry.sinks.commits import CommitLog
from rowferry.sources.inputs import build_parquet_sources
from rowferry.sources.schemas import SCHEMAS
from rowferry.specs import has_sql_spec, load_sql_spec
from rowferry.streaming.runner import StreamOptions
from tests.builders import InputFolder, nothing_is_small
from tests.comparing import assert_matches_sql


def needs_only_inputs(job: Callable) -> bool:
    _, _, *options = signature(job).parameters.values()
    return all(option.default is not option.empty for option in options)


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", list(jobs), ids=lambda job: job.__name__)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[Callable, Future]:
    """Run `check` for the job of each selected test that uses the requested fixture."""
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(check, job) for job in jobs}


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_checks_concurrently(
        request,
        lambda job: assert_matches_sql(
            job(spark, sample_dir), load_sql_spec(job), sample_dir
        ),
    )


@pytest.fixture(scope="module")
def large_plan_runs(request, spark, awkward_dir):
    def check(job):
        assert_matches_sql(job(spark, awkward_dir), load_sql_spec(job), awkward_dir)

    with nothing_is_small(spark):
        return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    """Each stream is stopped after its first batch, and its second fails right after each of its commits."""
    outputs = tmp_path_factory.mktemp("streams")
    file_by_file = build_parquet_sources(awkward_dir, files_per_batch=1)
    publish, crashed_tables = CommitLog.publish, []

    def publish_then_crash(log, commit):
        publish(log, commit)
        if commit.token and commit.token.endswith("/1"):
            crashed_tables.append(log.path)
            raise OSError("lost after the commit")
        return commit

    def check(job):
        output = f"{outputs}/{job.__name__}"
        job(spark, file_by_file, output, StreamOptions(max_batches=1))
        assert not any(table.startswith(output) for table in crashed_tables)
        result = job(
            spark, file_by_file, output, StreamOptions(restart_delay_seconds=0)
        )
        assert any(table.startswith(output) for table in crashed_tables)
        assert_matches_sql(result, load_sql_spec(job), awkward_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "publish", publish_then_crash)
        return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    folder = InputFolder(tmp_path_factory.mktemp("empty"))
    for kind in SCHEMAS:
        folder.add(kind, [])
    return run_checks_concurrently(
        request, lambda job: job(spark, folder.path).collect()
    )


@parametrize_jobs(filter(has_sql_spec, STREAMING_JOBS + BATCH_JOBS))
def test_sample_inputs(sample_runs, job):
    sample_runs[job].result()


@parametrize_jobs(filter(has_sql_spec, BATCH_JOBS))
def test_awkward_inputs_with_the_plans_for_large_ones(large_plan_runs, job):
    large_plan_runs[job].result()


@parametrize_jobs(filter(has_sql_spec, STREAMING_JOBS))
def test_awkward_inputs_in_batches_through_a_stop_and_crashes(interrupted_runs, job):
    interrupted_runs[job].result()


@parametrize_jobs(filter(needs_only_inputs, STREAMING_JOBS + BATCH_JOBS))
def test_empty_inputs_give_no_rows(empty_runs, job):
    assert empty_runs[job].result() == []
