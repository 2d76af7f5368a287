"""Command-line interface: `python -m shoptrail <job> <source> [options]`. Options are derived from job parameters."""

import argparse
import dataclasses
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shoptrail.jobs import JOBS
from shoptrail.session import build_session, get_hive_catalog_settings
from shoptrail.sources.tables import CATALOG_PREFIX


def _parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the optional parameters of a job, or the fields of one of its option classes."""
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.default is not param.empty
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    documentation = "\n".join(map(inspect.getdoc, getattr(target, "__mro__", [target])))
    descriptions = dict(re.findall(r"^(\w+): (.+)$", documentation, re.MULTILINE))
    for parameter in _parameters(target):
        param_type = parameter.annotation
        default = parameter.default
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        help_text = descriptions.get(parameter.name, "") + (
            f" (default: {default})" if default not in (None, ()) else ""
        )
        if param_type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            nargs = "*" if typing.get_origin(param_type) is Sequence else None
            item_type = (typing.get_args(param_type) or (param_type,))[0]
            parser.add_argument(
                flag, type=item_type, nargs=nargs, default=default, help=help_text
            )


def build_job_arguments(
    target: Callable, args: argparse.Namespace
) -> dict[str, object]:
    """Build a job's keyword arguments from the parsed command line, instantiating any option dataclasses."""
    return {
        parameter.name: (
            parameter.annotation(**build_job_arguments(parameter.annotation, args))
            if dataclasses.is_dataclass(parameter.annotation)
            else getattr(args, parameter.name)
        )
        for parameter in _parameters(target)
    }


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "shoptrail", description="Clickstream and ad-traffic analytics on Spark."
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "source",
            help="folder that holds <table>.parquet for each table, or catalog:<database>",
        )
        _add_options(command, job)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the job's result to this new folder as Parquet",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--metastore",
            metavar="FOLDER",
            help="keep the catalog in this local folder",
        )
        command.set_defaults(job=job)
    return parser


def _output_result(result: DataFrame, save: str | None, show: int) -> None:
    if save:
        result.write.parquet(save)
        result = result.sparkSession.read.parquet(save)
    if show:
        result.show(show, truncate=60)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    """Run one job. Cluster settings come from spark-submit or from Spark's own configuration files."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    uses_catalog = args.source.startswith(CATALOG_PREFIX) or "database" in args
    spark = build_session(
        f"shoptrail {args.job.__name__}",
        get_hive_catalog_settings(args.metastore) if uses_catalog else None,
    )
    _output_result(
        args.job(spark, args.source, **build_job_arguments(args.job, args)),
        args.save,
        args.show,
    )
