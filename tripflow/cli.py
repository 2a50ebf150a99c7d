"""The ``tripflow`` CLI. Each job and query is a subcommand with its parameters as options."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

import tripflow
from tripflow.catalog import all_jobs, all_queries
from tripflow.session import get_or_create_session
from tripflow.streaming.runner import EVERY_MINUTE, Schedule

DEFAULT_SHOW_ROWS = 20
_POLL_SECONDS = 0.2


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if param_type is Schedule:
        default_interval = EVERY_MINUTE.every
        interval_help = f"keep running at this interval ('{default_interval}' if none is named), not until drained"
        parser.add_argument(
            "--every", nargs="?", const=default_interval, help=interval_help
        )
        parser.add_argument(
            "--max-intake", type=int, help="most files or offsets in one batch"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=param_type, required=True)
    elif parameter.default is None:
        parser.add_argument(flag, type=get_args(param_type)[0])
    else:
        parse = param_type if param_type in (str, int, float) else json.loads
        default_help = f"default: {json.dumps(parameter.default)}"
        parser.add_argument(
            flag, type=parse, default=parameter.default, help=default_help
        )


def add_commands(subparsers: argparse.Action, functions: dict[str, Callable]) -> None:
    """Add a subcommand per function, with options for every parameter after the session."""
    for name, function in functions.items():
        signature = inspect.signature(function)
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        parser = subparsers.add_parser(name, help=summary, description=description)
        parser.set_defaults(function=function)
        for parameter in list(signature.parameters.values())[1:]:
            _add_option(parser, parameter)
        if signature.return_annotation is DataFrame:
            parser.add_argument(
                "--save", help="write the whole result to this new Parquet folder"
            )
            parser.add_argument(
                "--rows",
                type=int,
                default=DEFAULT_SHOW_ROWS,
                help="else show this many",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job, and one under ``query`` for each query."""
    parser = argparse.ArgumentParser(prog="tripflow", description=tripflow.__doc__)
    parser.add_argument("--version", action="version", version=tripflow.__version__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    add_commands(
        subparsers, {name.replace("_", "-"): job for name, job in all_jobs().items()}
    )
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of the standard tables."
    )
    add_commands(
        query_parser.add_subparsers(metavar="QUERY", required=True), all_queries()
    )
    return parser


def await_streams(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while any(s.isActive for s in streams) and not any(
            s.exception() for s in streams
        ):
            time.sleep(_POLL_SECONDS)
    finally:
        for stream in streams:
            stream.stop()
    for stream in streams:
        stream.awaitTermination()


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job or query."""
    options = vars((parser or build_parser()).parse_args(argv))
    function, save_path, num_rows = (
        options.pop(name, None) for name in ("function", "save", "rows")
    )
    if "every" in options:
        options["schedule"] = Schedule(options.pop("every"), options.pop("max_intake"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(tripflow.__name__).setLevel(logging.INFO)

    match function(get_or_create_session(f"tripflow {function.__name__}"), **options):
        case DataFrame() as result_df if save_path:
            result_df.write.parquet(save_path)
        case DataFrame() as result_df:
            result_df.show(num_rows, truncate=40)
        case StreamingQuery() as stream:
            await_streams([stream])
        case tuple() as streams:
            await_streams(streams)
