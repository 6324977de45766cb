"""Command-line interface: ``python -m ledgerlens JOB DATA_DIR [options]``. Options come from the job's signature."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal, InvalidOperation
from types import NoneType
from typing import get_args

from pyspark.sql import SparkSession

import ledgerlens
from ledgerlens.plans import Job, discover_jobs
from ledgerlens.session import build_session
from ledgerlens.sources.scratch import scratch_area


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line and run one of ``jobs`` (by default, the jobs in ``ledgerlens.plans``)."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(ledgerlens.__name__).setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        run(spark, args)
    except (LookupError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    finally:
        spark.stop()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected job, save or show its result, then clean up its scratch tables."""
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    with scratch_area(spark):
        result = args.job(spark, args.data_dir, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=60)


def build_parser(jobs: Mapping[str, Job] | None = None) -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerlens", description=ledgerlens.__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for option in _get_job_options(job):
            _add_option(subparser, option)
        common = subparser.add_argument_group("options of every job")
        common.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        common.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="otherwise, print this many rows",
        )
        common.add_argument(
            "--master", help="the Spark master, if spark-submit doesn't set it"
        )
        common.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting, NAME=VALUE",
        )
    return parser


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


# (parser, metavar) for each job parameter type that can't be used directly as an argparse type.
_OPTION_TYPES = {
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (seconds, "SECONDS"),
    Decimal: (amount, "AMOUNT"),
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    option_type = next(
        (arg for arg in get_args(option.annotation) if arg is not NoneType),
        option.annotation,
    )
    converter, metavar = _OPTION_TYPES.get(option_type, (option_type, None))
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    elif option.default is inspect.Parameter.empty:
        parser.add_argument(flag, type=converter, metavar=metavar, required=True)
    else:
        help_text = None if option.default is None else f"default: {option.default}"
        parser.add_argument(
            flag,
            type=converter,
            metavar=metavar,
            default=option.default,
            help=help_text,
        )
