"""Run a job from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from riskframe import plans, streaming
from riskframe.session import session_builder
from riskframe.streaming.runner import Pace
from riskframe.workspace import scratch_scope

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions that take a Spark session and return a DataFrame."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def find_jobs() -> Jobs:
    """Discover the jobs in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's parameters.

    ``jobs`` defaults to the result of ``find_jobs``.
    """
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", metavar="PATH", help="save the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the requested job, print and optionally save its result, and clean up its scratch tables."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    show_limit = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)

    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"riskframe {job.__name__}").getOrCreate()
    )
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if result_path:
            result_df.write.parquet(result_path)
            result_df = spark.read.schema(result_df.schema).parquet(result_path)
        result_df.show(show_limit, truncate=False)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, Pace):
        parser.add_argument(
            "--every",
            dest=name,
            type=lambda interval: Pace(interval=interval),
            default=default,
            metavar="INTERVAL",
            help="keep running, and look for new files this often, as in '1 minute'",
        )
    else:
        arg_type, help_text = (
            (str, None) if default is None else (type(default), f"default: {default}")
        )
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)
