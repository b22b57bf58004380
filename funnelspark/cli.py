"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import InvalidOperation
from types import ModuleType, NoneType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from funnelspark.errors import JobError
from funnelspark.operators.data_tests import require_passed
from funnelspark.plans.exports import checks as export_checks
from funnelspark.plans.exports import normal_forms
from funnelspark.plans.exports import reports as export_reports
from funnelspark.plans.loads import events, housekeeping, masters, orders, recovery
from funnelspark.plans.sales import (
    access,
    catalogue,
    deals,
    estimates,
    flat_files,
    staging,
    teams,
    win_scores,
)
from funnelspark.plans.sales import checks as sales_checks
from funnelspark.plans.sales import star as sales_star
from funnelspark.plans.shop import checks as shop_checks
from funnelspark.plans.shop import (
    churn,
    daily_run,
    delivery,
    monitoring,
    recommendations,
)
from funnelspark.plans.shop import reports as shop_reports
from funnelspark.plans.shop import star as shop_star
from funnelspark.session import build_session
from funnelspark.sources.destinations import destination_from_settings
from funnelspark.streaming import sales as sales_streams
from funnelspark.streaming import shop as shop_streams

log = logging.getLogger("funnelspark")

Job = Callable[..., DataFrame]

JOB_MODULES = (
    staging,
    sales_star,
    sales_checks,
    catalogue,
    flat_files,
    deals,
    teams,
    access,
    estimates,
    win_scores,
    shop_star,
    daily_run,
    monitoring,
    delivery,
    shop_reports,
    shop_checks,
    churn,
    recommendations,
    normal_forms,
    export_reports,
    export_checks,
    orders,
    events,
    masters,
    recovery,
    housekeeping,
    sales_streams,
    shop_streams,
)

# Jobs whose required settings are validated before the CLI runs them.
SETTINGS_VALIDATORS = {catalogue.product_master_load: destination_from_settings}

# Jobs whose result is validated after it is shown, to determine the exit code.
RESULT_VALIDATORS = {sales_checks.star_data_tests: require_passed}

_DIRECTORY_ARGS = {
    "source_dir": "the folder of raw sources",
    "warehouse_dir": "the folder of stored tables (default: a new one in shared storage)",
    "table_dir": "the folder of one stored table",
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> list[Job]:
    """Return the public functions defined in `modules` whose first parameter is `spark`."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    ]


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("funnelspark", description="Run a job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in find_jobs(modules):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        common = subparser.add_argument_group("options of every job")
        common.add_argument(
            "--output", help="also write the result as Parquet to this new folder"
        )
        common.add_argument(
            "--show", type=int, default=40, help="rows to print (default: 40)"
        )
        common.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run the job named on the command line; return 0 on success and 1 on failure."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job, output, show, conf = (
        arguments.pop(name) for name in ("job", "output", "show", "conf")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(job.__name__, dict(conf))
        if job in SETTINGS_VALIDATORS:
            SETTINGS_VALIDATORS[job](spark)
        result_df = job(spark, **arguments)
        if output:
            result_df.write.parquet(output)
            result_df = spark.read.schema(result_df.schema).parquet(output)
        if show:
            result_df.show(show, truncate=False)
        if job in RESULT_VALIDATORS:
            RESULT_VALIDATORS[job](result_df)
    except Exception as error:
        log.error(
            "%s failed: %s",
            job.__name__,
            error,
            exc_info=not isinstance(error, JobError),
        )
        return 1
    return 0


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a directory parameter as a positional argument, or a keyword-only one as an option."""
    if parameter.kind is not parameter.KEYWORD_ONLY:
        nargs = None if parameter.default is parameter.empty else "?"
        parser.add_argument(
            parameter.name, nargs=nargs, help=_DIRECTORY_ARGS.get(parameter.name)
        )
        return
    if parameter.annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(parameter.annotation) is Sequence:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": _value_parser(parameter.annotation)}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _value_parser(annotation: Any) -> Callable[[str], Any]:
    """Return a parser for the annotated type. Optional types also accept 'none'."""
    types = get_args(annotation) or (annotation,)

    def value(text: str) -> Any:
        if NoneType in types and text == "none":
            return None
        try:
            return _PARSERS.get(types[0], types[0])(text)
        except InvalidOperation as error:
            raise ValueError(text) from error

    return value


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value
