from pathlib import Path
from types import SimpleNamespace

import pytest

from rowferry.files import Location
from rowferry.properties import read_properties
from rowferry.sizes import collect_bounded, is_small
from rowferry.workspace import (
    CHECKPOINT_SETTING,
    cached,
    materialize,
    new_workspace_dir,
    run_concurrently,
    scratch_scope,
)


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def get_data_dir(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_workspace_dir_is_under_configured_checkpoint_dir():
    session = fake_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_workspace_dir(session, "label").startswith(
        "hdfs:///shared/rowferry/label-"
    )


def test_cluster_workspace_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_workspace_dir(fake_cluster_session({}), "x")


def test_scratch_scope_removes_only_its_own_temp_dirs(spark):
    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_data_dir(materialize(spark.range(3)))
        (thread_dir,) = run_concurrently(
            spark, [lambda: get_data_dir(materialize(spark.range(3)))]
        )
        persistent_dir = get_data_dir(materialize(spark.range(3), lasting=True))
    assert [
        path.exists() for path in (unscoped_dir, scoped_dir, thread_dir, persistent_dir)
    ] == [True, False, False, True]


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.is_cached
        raise ZeroDivisionError
    assert not df.is_cached


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), "numbers", bound=3)) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), "numbers", bound=3)


def test_is_small_uses_input_size_not_estimated_output_size(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**9).filter("id = 1"))
    assert not is_small(spark.range(10).union(spark.range(10**9)))


def test_publish_text_does_not_overwrite_existing_file(spark, output):
    location = Location(spark, output)
    location.publish_text("note", "größe")
    with pytest.raises(FileExistsError):
        location.publish_text("note", "other")
    assert location.read_text("note") == "größe"


def test_read_properties_preserves_equals_in_values_and_does_not_leak_malformed_lines(
    tmp_path,
):
    # These are dummy credentials for the test.
    path = tmp_path / "client.properties"
    path.write_text("# comment\n\nuser = me\nlogin=module required user=me;\n")
    assert read_properties(str(path)) == {
        "user": "me",
        "login": "module required user=me;",
    }
    path.write_text("user=me\nsecret\n")
    with pytest.raises(ValueError, match="line 2") as exc_info:
        read_properties(str(path))
    assert "secret" not in str(exc_info.value)
