"""Command-line interface: `python -m foldwise JOB --input FOLDER --output FOLDER [options]`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from foldwise import jobs
from foldwise.runtime import build_session
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import DEFAULT_FEATURES, Inputs

_SHARED_OPTIONS = (
    "job",
    "input",
    "output",
    "master",
    "table",
    "feature_columns",
    "header",
    "unkeyed",
)


def _add_job_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword argument, inferring its type from the default value."""
    flag = "--" + param.name.replace("_", "-")
    default = param.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            nargs="+",
            type=type(default[0]),
            default=default,
            help="default: %(default)s",
        )
    elif callable(default):
        parser.add_argument(
            flag, type=pkgutil.resolve_name, default=default, metavar="MODULE:FUNCTION"
        )
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    repeatable = {"action": "append", "default": []}
    parser.add_argument(
        "--table", **repeatable, metavar="NAME=PATH", help="a table that lies elsewhere"
    )
    parser.add_argument(
        "--feature-columns",
        nargs="+",
        default=DEFAULT_FEATURES,
        help="the features of CSV inputs",
    )
    parser.add_argument(
        "--header",
        **repeatable,
        metavar="COLUMN=NAME",
        help="a column's name in the CSV files"
    )
    parser.add_argument(
        "--unkeyed",
        **repeatable,
        metavar="NAME",
        help="a CSV table whose lines need numbering"
    )


def build_parser(catalogue: ModuleType = jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job exported by `catalogue`, using job docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog=catalogue.__package__, description=catalogue.__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name in catalogue.__all__:
        job = getattr(catalogue, name)
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            required="source" not in parameters,
            help="the folder that holds the input",
        )
        subparser.add_argument(
            "--output",
            help="the folder for results; without it, the first rows are shown",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        if "source" in parameters:
            _add_table_options(subparser)
        for param in list(parameters.values())[2:]:
            if param.name != "output":
                _add_job_option(subparser, param)
    return parser


def _build_inputs(options: argparse.Namespace) -> Inputs:
    table_paths, headers = (
        dict(pair.split("=", 1) for pair in pairs)
        for pairs in (options.table, options.header)
    )
    return Inputs(
        options.input,
        table_paths,
        tuple(options.feature_columns),
        headers,
        tuple(options.unkeyed),
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and write any returned DataFrame as `result`, or show it if no output directory is set."""
    job: Callable = options.job
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name not in _SHARED_OPTIONS
    }
    if "output" in parameters:
        job_kwargs["output"] = options.output
    result = job(
        spark,
        _build_inputs(options) if "source" in parameters else options.input,
        **job_kwargs
    )
    if isinstance(result, DataFrame) and options.output:
        JobOutput(spark, options.output).table("result", result)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None, catalogue: ModuleType = jobs) -> None:
    """Parse command-line arguments and run the selected job."""
    options = build_parser(catalogue).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("foldwise").setLevel(logging.INFO)
    run(build_session(options.master), options)
