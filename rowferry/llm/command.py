"""Command-line interface for jobs that run on a corpus directory."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowferry.session import get_session
from rowferry.workspace import scratch_scope


def run_command(
    jobs: Sequence[Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job selected on the command line, or the only job in `jobs`, and write its result as Parquet."""
    jobs_by_name = {job.__name__: job for job in jobs}
    summaries = "\n".join(
        f"{name}: {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = ArgumentParser(
        description=summaries, formatter_class=RawDescriptionHelpFormatter
    )
    parser.set_defaults(job=jobs[0].__name__)
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and the other tables",
    )
    parser.add_argument(
        "--save",
        required=True,
        metavar="FOLDER",
        help="write the result to this new folder",
    )
    args = parser.parse_args(argv)
    spark = get_session(f"rowferry {args.job}")
    with scratch_scope(spark):
        jobs_by_name[args.job](spark, args.data).write.parquet(args.save)
