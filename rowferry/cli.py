"""Command-line interface with one subcommand per job. Options are generated from each job's function signature."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args
from urllib.parse import parse_qsl, urlsplit

from rowferry.jobs import JOBS
from rowferry.operators.envelopes import EXACT_NUMBERS_SETTING
from rowferry.properties import read_properties
from rowferry.session import get_session
from rowferry.sources.inputs import Locations, Source, build_parquet_sources
from rowferry.sources.kafka import Broker, KafkaSource
from rowferry.sources.parquet import ParquetSource
from rowferry.sources.schemas import SCHEMAS
from rowferry.streaming.runner import StreamOptions
from rowferry.workspace import scratch_scope

# Keyword arguments for `add_argument`, keyed by parameter type.
_OPTION_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Broker: {"metavar": "SERVERS"},
}

# Help text for common parameters. Job-specific parameters are documented in each job's docstring.
_OPTION_HELP = {
    "output": "the folder for all that the job writes; name it again to resume or repeat the job",
    "checkpoint": "default: the folder checkpoint within the output",
    "store": "the output folder of the job that fills the store",
    "broker": "also send the messages to this Kafka cluster",
}


def _to_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(function).parameters.values()
        if parameter.name != "spark"
    ]


def _get_parameter_type(parameter: inspect.Parameter) -> object:
    """Return the annotated type, unwrapping `T | None` to `T` for optional parameters."""
    is_optional = (
        isinstance(parameter.annotation, UnionType) and parameter.default is None
    )
    return get_args(parameter.annotation)[0] if is_optional else parameter.annotation


def _add_option(add_argument: Callable, parameter: inspect.Parameter) -> None:
    # Require `output`: without it, a job writes to a new scratch directory that later runs cannot resume from.
    required = parameter.default is parameter.empty or parameter.name == "output"
    default = None if required else parameter.default
    add_argument(
        _to_flag(parameter.name),
        required=required,
        default=default,
        help=_OPTION_HELP.get(
            parameter.name, "default: %(default)s" if default else None
        ),
        **_OPTION_KWARGS_BY_TYPE[_get_parameter_type(parameter)],
    )


def _add_input_options(parser: ArgumentParser) -> None:
    inputs = parser.add_argument_group(
        "inputs", "A LOCATION is a Parquet path or kafka://SERVERS/TOPIC[?group=NAME]."
    )
    inputs.add_argument(
        "--data",
        metavar="FOLDER",
        help="holds each input not named below as KIND.parquet",
    )
    for kind in SCHEMAS:
        inputs.add_argument(_to_flag(kind), metavar="LOCATION")
    inputs.add_argument(
        "--files-per-batch",
        type=int,
        help="cut a stream of files by their number instead of size",
    )
    inputs.add_argument(
        "--kafka-properties",
        metavar="FILE",
        help="further client settings, as name=value lines",
    )
    inputs.add_argument(
        "--respell-numbers",
        action="store_true",
        help="let 1.10 become 1.1; parses a little faster",
    )


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    for parameter in _get_parameters(job):
        if _get_parameter_type(parameter) == Locations:
            _add_input_options(parser)
        elif _get_parameter_type(parameter) is StreamOptions:
            streaming = parser.add_argument_group(
                "streaming", inspect.getdoc(StreamOptions)
            )
            for field in _get_parameters(StreamOptions):
                _add_option(streaming.add_argument, field)
        else:
            _add_option(parser.add_argument, parameter)
    result = parser.add_argument_group("result")
    result.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )
    result.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="else print so many rows (default: 20)",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rowferry",
        description="Rule-driven routing of change data into dimension tables.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_job_options(job_parser, job)
    return parser


def _build_broker(servers: str, args: Namespace) -> Broker:
    return Broker(servers, read_properties(args.kafka_properties))


def _source(location: str, args: Namespace) -> Source:
    if not location.startswith("kafka://"):
        return ParquetSource(location, args.files_per_batch)
    url = urlsplit(location)
    options = {
        name: int(value) if name == "partitions" else value
        for name, value in parse_qsl(url.query)
    }
    return KafkaSource(_build_broker(url.netloc, args), url.path.lstrip("/"), **options)


def _resolve_argument(parameter: inspect.Parameter, args: Namespace) -> object:
    if _get_parameter_type(parameter) == Locations:
        sources = {
            kind: _source(getattr(args, kind), args)
            for kind in SCHEMAS
            if getattr(args, kind)
        }
        return (
            build_parquet_sources(args.data, args.files_per_batch) | sources
            if args.data
            else sources
        )
    if _get_parameter_type(parameter) is StreamOptions:
        return StreamOptions(**resolve_arguments(StreamOptions, args))
    value = getattr(args, parameter.name)
    return (
        _build_broker(value, args)
        if _get_parameter_type(parameter) is Broker and value
        else value
    )


def resolve_arguments(function: Callable, args: Namespace) -> dict[str, object]:
    """Build the keyword arguments for `function`, excluding `spark`, from the parsed CLI arguments."""
    return {
        parameter.name: _resolve_argument(parameter, args)
        for parameter in _get_parameters(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    job = JOBS[args.job]
    job_kwargs = resolve_arguments(job, args)
    spark = get_session(f"rowferry {args.job}")
    if getattr(args, "respell_numbers", False):
        spark.conf.set(EXACT_NUMBERS_SETTING, "false")
    with scratch_scope(spark):
        result_df = job(spark, **job_kwargs)
        if args.save:
            result_df.write.parquet(args.save)
        elif args.show:
            result_df.show(args.show, truncate=100)
