"""Command-line interface: ``python -m tastegrid <job> --data-dir <folder> [options]``.

Options are generated from each job's function signature. Dataclass parameters expand to one option per field.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from tastegrid.jobs import JOBS, Job
from tastegrid.models.published import ModelNotFoundError
from tastegrid.session import start_session
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.workspace import scratch_scope


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job in its own Spark session, then clean up its intermediate tables."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    with start_session(f"tastegrid {args.job}") as spark, scratch_scope(spark):
        try:
            run(spark, args)
        except (ValueError, ModelNotFoundError, FileExistsError) as exc:
            raise SystemExit(f"tastegrid {args.job}: {exc}") from exc


def build_parser(jobs: Mapping[str, Job] = JOBS) -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="tastegrid", description="Run one job over a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result-dir",
            help="write the result to the subfolder 'result' instead of printing it",
        )
        subparser.add_argument(
            "--result-format", choices=("parquet", "json"), default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of rows to print (default: 20)"
        )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected job and print or write its result."""
    result_df = args.function(spark, **_build_job_kwargs(args.function, args))
    if args.result_dir is None:
        result_df.show(args.show, truncate=60)
    elif args.result_format == "json":
        Outputs(spark, args.result_dir).write_json("result", result_df)
    else:
        Outputs(spark, args.result_dir).write_table("result", result_df)


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return (
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    )


def _add_options(parser: ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        param_type = parameter.annotation
        if is_dataclass(param_type):
            _add_options(
                parser.add_argument_group(parameter.name, inspect.getdoc(param_type)),
                param_type,
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=next(iter(get_args(param_type)), param_type),
                nargs="+" if get_origin(param_type) is Sequence else None,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )


def _build_job_kwargs(function: Callable, args: Namespace) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_cli_parameters(function):
        param_type = parameter.annotation
        is_group = is_dataclass(param_type)
        kwargs[parameter.name] = (
            param_type(**_build_job_kwargs(param_type, args))
            if is_group
            else getattr(args, parameter.name)
        )
    return kwargs
