"""Command-line interface: ``tillbook etl``, ``tillbook run <job>`` and ``tillbook jobs``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillbook.checkpoints import is_local
from tillbook.plans.etl import SUMMARY_CSV, SUMMARY_TABLE, Outputs, run_etl
from tillbook.plans.lines import DEFAULT_RULES, Rules
from tillbook.plans.validation import ValidationError
from tillbook.registry import Job, all_jobs
from tillbook.session import create_spark_session
from tillbook.sources.jdbc import URL_VARIABLE, Database
from tillbook.sources.parquet import ParquetFolder
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger("tillbook")

_OPTION_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class UsageError(Exception):
    """Raised when command-line arguments are missing or invalid."""


def _build_parser() -> argparse.ArgumentParser:
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--warehouse",
        help="folder for stored tables (default, in local mode only: warehouse)",
    )
    storage.add_argument(
        "--namespace",
        help="their database in the catalog (default: 'etl', or the job's name)",
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Customer analytics for an online shop, on Spark."
    )
    commands = parser.add_subparsers(required=True)

    etl = commands.add_parser(
        "etl",
        parents=[storage],
        help="build, validate and publish the customer summary",
    )
    source = etl.add_mutually_exclusive_group()
    source.add_argument(
        "--data",
        help="read this folder of Parquet tables, and write the table to the warehouse",
    )
    source.add_argument(
        "--database-url",
        help=f"read from and write to this database (default: ${URL_VARIABLE})",
    )
    etl.add_argument(
        "--connections",
        type=int,
        default=8,
        help="database connections per table (default: %(default)s)",
    )
    etl.add_argument("--table", default=SUMMARY_TABLE, help="default: %(default)s")
    etl.add_argument("--csv", default=SUMMARY_CSV, help="default: %(default)s")
    etl.add_argument(
        "--single-file",
        action="store_true",
        help="write one sorted CSV file instead of a folder of parts",
    )
    etl.add_argument(
        "--excluded-status",
        default=DEFAULT_RULES.excluded_status,
        help="default: %(default)s",
    )
    etl.add_argument(
        "--quantity-limit",
        type=int,
        default=DEFAULT_RULES.quantity_limit,
        help="default: %(default)s",
    )
    etl.set_defaults(command=_etl)

    run = commands.add_parser(
        "run", parents=[storage], help="run one job on a folder of Parquet tables"
    )
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'tillbook jobs'"
    )
    run.add_argument("--data", required=True, help="the folder of Parquet tables")
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set one of the job's options",
    )
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the jobs and their options").set_defaults(
        command=_list_jobs
    )
    return parser


def _create_spark_session() -> SparkSession:
    """Return the active session, or create one with Hive support so that tables persist across runs."""
    return SparkSession.getActiveSession() or create_spark_session(
        SparkSession.builder.enableHiveSupport()
    )


def _create_warehouse(
    spark: SparkSession, args: argparse.Namespace, default_namespace: str
) -> Warehouse:
    namespace = args.namespace or default_namespace
    if not (args.warehouse or is_local(spark)):
        raise UsageError("on a cluster, give --warehouse a folder on shared storage")
    return Warehouse(spark, namespace, f"{args.warehouse or 'warehouse'}/{namespace}")


def _etl(args: argparse.Namespace) -> None:
    if not (args.data or args.database_url or os.environ.get(URL_VARIABLE)):
        raise UsageError(f"give --data or --database-url, or set {URL_VARIABLE}")
    spark = _create_spark_session()
    if args.data:
        source = ParquetFolder(spark, args.data)
        sink = _create_warehouse(spark, args, "etl")
    else:
        source = sink = Database.connect(spark, args.database_url, args.connections)
    outputs = Outputs(sink, args.csv, args.table, args.single_file)
    run_etl(source, outputs, Rules(args.excluded_status, args.quantity_limit))


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.annotation in _OPTION_PARSERS
    }


def _parse_options(job: Job, assignments: Sequence[str]) -> dict:
    job_options, values = _get_job_options(job), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in job_options:
            raise UsageError(f"{job.__name__} has no option {name!r}")
        try:
            values[name] = _OPTION_PARSERS[job_options[name].annotation](raw_value)
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return values


def _run(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    options = _parse_options(job, args.set)
    spark = _create_spark_session()
    if "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = _create_warehouse(spark, args, args.job)
    result_df = job(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        options = "".join(
            f" [{option.name}={option.default}]"
            for option in _get_job_options(job).values()
        )
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if the summary fails validation, and 2 for invalid arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (UsageError, FileExistsError) as error:
        parser.error(str(error))
    except ValidationError as error:
        log.error("%s. Nothing was published.", error)
        return 1
    return 0
