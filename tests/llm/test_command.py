import pytest

from rowferry.llm.command import run_command
from rowferry.llm.queries import JOBS, formatted_turns, read_table


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        run_command(JOBS, ["--help"])
    help_text = capsys.readouterr().out
    assert all(f"{job.__name__}: " in help_text for job in JOBS)


@pytest.mark.parametrize(
    "jobs, choice", [(JOBS, ["formatted_turns"]), ([formatted_turns], [])]
)
def test_saves_output_of_selected_or_only_job(spark, sample_dir, output, jobs, choice):
    run_command(jobs, [*choice, "--data", sample_dir, "--save", output])
    assert (
        spark.read.parquet(output).count()
        == read_table(spark, sample_dir, "conversations").count()
    )
