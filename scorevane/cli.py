"""Command-line interface. Each query or job is a subcommand, with its parameters exposed as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from scorevane import plans, streaming
from scorevane.session import get_session
from scorevane.sources.formats import write_table

JobRegistry = dict[str, Callable[..., DataFrame]]

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Collect public ``(spark, data_dir, ...) -> DataFrame`` functions by name, excluding ``read_*`` helpers."""
    jobs = {}
    for name, function in (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    ):
        signature = inspect.signature(function)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        if (
            has_job_params
            and signature.return_annotation is DataFrame
            and not name.startswith(("_", "read_"))
        ):
            jobs[name] = function
    return dict(sorted(jobs.items()))


def get_default_jobs() -> JobRegistry:
    """Return the batch and streaming jobs from the ``plans`` and ``streaming`` packages."""
    module_infos = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_jobs(
        *(
            importlib.import_module(module.name)
            for modules in module_infos
            for module in modules
        )
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if arg_type is bool:
        subparser.add_argument(flag, action="store_true")
        return
    subparser.add_argument(
        flag,
        type=_ARG_PARSERS.get(arg_type, arg_type),
        nargs="*" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, falling back to the default jobs."""
    parser = argparse.ArgumentParser(
        prog="scorevane", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_default_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", default=".", help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result",
            help="write the result to this new .csv, .parquet or .json table",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run one job, and show or write its result."""
    options = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scorevane").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("result")
    try:
        result_df = job(get_session(), **options)
    except (ValueError, LookupError, FileNotFoundError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if output_path:
        write_table(result_df, output_path)
    else:
        result_df.show()
