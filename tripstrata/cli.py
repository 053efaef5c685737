"""Command-line interface for the jobs, so that a scheduler can run each as a separate task."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstrata.audits import queries as audit_queries
from tripstrata.audits.layers import reconcile
from tripstrata.models import queries as model_queries
from tripstrata.operators import indicators
from tripstrata.plans import queries as job_queries
from tripstrata.plans.compaction import compact
from tripstrata.plans.extract import run_extract
from tripstrata.plans.load import roll_back, run_load, run_reload
from tripstrata.plans.queue import load_log_table, run_queue
from tripstrata.plans.review import review_log_table, run_review
from tripstrata.plans.setup import create_tables, run_setup
from tripstrata.plans.transform import run_quarantine, run_transform
from tripstrata.plans.trusted import refresh_trusted, run_trusted
from tripstrata.reports import queries as report_queries
from tripstrata.services import SERVICE_NAMES, Service, resolve_services
from tripstrata.session import create_literal_df, session_builder
from tripstrata.sources.catalog import SESSION_CATALOG
from tripstrata.sources.comments import DescriptionTable
from tripstrata.sources.data_folder import read_table
from tripstrata.sources.lake import DEFAULT_DESCRIPTIONS, Lake
from tripstrata.sources.landing import LAYOUTS, Landing
from tripstrata.streaming import queries as stream_queries

Query = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name. Each takes a session and a data folder."""
    return {
        name: function
        for module in (
            job_queries,
            audit_queries,
            report_queries,
            stream_queries,
            model_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exits non-zero on any failure, so downstream tasks don't start."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    try:
        result = args.run(session_builder().getOrCreate(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=80)


def _setup(spark: SparkSession, args: Arguments) -> None:
    """Create the raw folder and the databases if they don't exist."""
    run_setup(_build_lake(spark, args))
    if args.tables:
        create_tables(_build_lake(spark, args))


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Load the landing files for a date range into the raw layer."""
    run_extract(
        _build_lake(spark, args),
        _build_landing(spark, args),
        args.start,
        args.end,
        _get_declared_services(args),
    )


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Clean the monthly raw data and write it to the refined table."""
    run_transform(
        _build_lake(spark, args), args.services, args.months, args.extra_columns
    )


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the raw rows that the transform rejects, with their rejection reasons."""
    run_quarantine(_build_lake(spark, args), args.services, args.months)


def _trusted(spark: SparkSession, args: Arguments) -> None:
    """Publish both indicator tables."""
    (refresh_trusted if args.incremental else run_trusted)(_build_lake(spark, args))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Run setup, extract, transform and trusted for a date range."""
    lake = _build_lake(spark, args)
    landing = _build_landing(spark, args)
    run_load(
        lake,
        landing,
        args.start,
        args.end,
        _get_declared_services(args),
        args.run_id,
        _get_extra_field_names(args),
    )


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Overwrite redelivered months and refresh the indicators."""
    lake = _build_lake(spark, args)
    landing = _build_landing(spark, args)
    with lake.one_version() as staged_lake:
        for service in _get_declared_services(args):
            run_reload(
                staged_lake,
                landing,
                service,
                args.months,
                args.least_share,
                _get_extra_field_names(args),
            )
    refresh_trusted(lake)


def _versions(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the readable versions of the refined table, with the months that each wrote."""
    table = _build_lake(spark, args).history
    readable_versions = table.versions()
    partitions = (
        (int(version), *file_key)
        for version, *file_key in table.stored.stored_partitions()
    )
    rows = sorted(
        partition for partition in partitions if partition[0] in readable_versions
    )
    return create_literal_df(
        spark, rows, "version int, service string, month_start date"
    )


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back a version of the refined table, along with the indicators."""
    roll_back(_build_lake(spark, args), args.version)


def _expire(spark: SparkSession, args: Arguments) -> None:
    """Expire old versions of the refined table and print the folders that can be deleted."""
    for folder in _build_lake(spark, args).history.expire(args.keep):
        print(folder.path)


def _queue(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process a data folder's load requests and show the log of all loaded files."""
    lake = _build_lake(spark, args)
    run_queue(lake, read_table(spark, args.data, "load_requests"), args.data)
    return load_log_table(lake).read()


def _review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish complete late deliveries, hold back incomplete ones, and show the review log."""
    lake = _build_lake(spark, args)
    run_review(lake, args.data, args.services, args.least_share)
    return review_log_table(lake).read()


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile the landing files, raw layer and refined table for each month."""
    report = reconcile(
        _build_lake(spark, args), _build_landing(spark, args), args.services
    )
    return report.orderBy("service", "month_start")


def _compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compact the refined partitions that consist of many small files."""
    return compact(_build_lake(spark, args).trips)


def _follow(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query on the files that have arrived since its last run on this lake."""
    all_queries()[args.name](spark, args.data, _build_lake(spark, args))


def _amounts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the refined table for one service's mean total in each month of a range."""
    refined = _build_lake(spark, args).trips.read()
    return indicators.mean_amount_by_month(
        refined, args.service, args.first_month, args.last_month
    )


def _passengers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query the refined table for mean passengers and trips per hour of day in one month."""
    return indicators.passengers_by_hour(
        _build_lake(spark, args).trips.read(), args.month
    )


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a job, audit, report, stream or model on the tables of a data folder."""
    return all_queries()[args.name](spark, args.data)


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    descriptions = (
        DescriptionTable.read(spark, args.docs) if args.docs else DEFAULT_DESCRIPTIONS
    )
    return Lake.at(
        spark,
        args.lake,
        raw_path=args.raw_path,
        catalog=args.catalog,
        refined_db=args.refined_db,
        trusted_db=args.trusted_db,
        descriptions=descriptions,
        versioned=args.versioned,
    )


def _build_landing(spark: SparkSession, args: Arguments) -> Landing:
    return LAYOUTS[args.layout](spark, args.landing)


def _get_declared_services(args: Arguments) -> list[Service]:
    return [
        service.with_fields(**dict(args.fields))
        for service in resolve_services(args.services)
    ]


def _get_extra_field_names(args: Arguments) -> list[str]:
    return [name for name, _ in args.fields]


def _field(text: str) -> tuple[str, str]:
    match = re.fullmatch(r"(\w+):(string|bigint|double|timestamp_ntz)", text.lower())
    if not match:
        raise argparse.ArgumentTypeError(
            "TYPE is string, bigint, double or timestamp_ntz"
        )
    return match[1], match[2]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripstrata",
        description=__doc__,
        epilog="@FILE stands for the arguments in that file, one on each line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = _build_shared_options()

    def add_command(
        name: str, handler: Callable, *option_groups: str
    ) -> argparse.ArgumentParser:
        parents = [shared_options[group] for group in option_groups]
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.description = handler.__doc__
        subparser.set_defaults(run=handler)
        return subparser

    setup = add_command("setup", _setup, "lake")
    setup.add_argument(
        "--tables", action="store_true", help="also create the published tables"
    )
    add_command("extract", _extract, "lake", "landing", "dates", "services", "fields")
    transform = add_command("transform", _transform, "lake", "services", "months")
    transform.add_argument(
        "--extra-columns", nargs="+", default=(), help="raw fields to keep too"
    )
    add_command("quarantine", _quarantine, "lake", "services", "months")
    trusted = add_command("trusted", _trusted, "lake")
    trusted.add_argument(
        "--incremental", action="store_true", help="read changed partitions only"
    )
    load = add_command("load", _load, "lake", "landing", "dates", "services", "fields")
    load.add_argument(
        "--run-id", help="a restart under the same id skips the finished tasks"
    )
    reload = add_command(
        "reload", _reload, "lake", "landing", "services", "months", "fields"
    )
    reload.add_argument(
        "--least-share",
        type=float,
        default=0,
        help="of the stored rows that a new file must reach",
    )
    add_command("queue", _queue, "lake", "data", "output")
    review = add_command("review", _review, "lake", "data", "services", "output")
    review.add_argument(
        "--least-share",
        type=float,
        default=0.9,
        help="of a month's trips that a file must reach",
    )
    add_command("versions", _versions, "lake", "output")
    rollback = add_command("roll-back", _roll_back, "lake")
    rollback.add_argument("--version", type=int, help="default: the newest")
    expire = add_command("expire", _expire, "lake")
    expire.add_argument(
        "--keep", type=int, required=True, help="how many versions stay"
    )
    add_command("reconcile", _reconcile, "lake", "landing", "services", "output")
    add_command("compact", _compact, "lake", "output")

    amounts = add_command("amounts", _amounts, "lake", "output")
    amounts.add_argument("--service", choices=SERVICE_NAMES, required=True)
    amounts.add_argument("--first-month", metavar="yyyy-MM", required=True)
    amounts.add_argument("--last-month", metavar="yyyy-MM", required=True)
    passengers = add_command("passengers", _passengers, "lake", "output")
    passengers.add_argument("--month", metavar="yyyy-MM", required=True)

    stream_names = [name for name in all_queries() if name.startswith("stream_")]
    follow = add_command("follow", _follow, "lake", "data")
    follow.add_argument(
        "name", choices=stream_names, metavar="NAME", help="one of %(choices)s"
    )
    query = add_command("query", _query, "data", "output")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def _build_shared_options() -> dict[str, argparse.ArgumentParser]:
    """Build a parent parser for each group of options shared between commands."""
    groups = defaultdict(lambda: argparse.ArgumentParser(add_help=False))

    def add_option(group: str, flag: str, text: str, **kwargs) -> None:
        groups[group].add_argument(flag, help=text, **kwargs)

    add_option("lake", "--lake", "folder that holds the layers", required=True)
    add_option("lake", "--raw-path", "folder of the raw layer (default: LAKE/raw)")
    add_option("lake", "--catalog", "default: %(default)s", default=SESSION_CATALOG)
    add_option("lake", "--refined-db", "default: %(default)s", default="refined")
    add_option("lake", "--trusted-db", "default: %(default)s", default="trusted")
    add_option(
        "lake",
        "--docs",
        "descriptions as Parquet or JSON (default: the built-in texts)",
    )
    add_option(
        "lake",
        "--versioned",
        "let a new lake keep its trips' history",
        action="store_true",
    )
    add_option("landing", "--landing", "folder in which files arrive", required=True)
    add_option(
        "landing",
        "--layout",
        "one file per service and month (default), or a data folder's tables",
        choices=LAYOUTS,
        default="files",
    )
    add_option(
        "dates", "--start", "any day of the first month, dd/MM/yyyy", required=True
    )
    add_option("dates", "--end", "any day of the last month, dd/MM/yyyy", required=True)
    add_option("months", "--months", "default: all", nargs="+", metavar="yyyy-MM")
    add_option(
        "services",
        "--services",
        "one or more",
        nargs="+",
        choices=SERVICE_NAMES,
        required=True,
    )
    add_option(
        "fields",
        "--fields",
        "further fields of the files; once the refined table has them, all jobs carry them",
        nargs="+",
        type=_field,
        default=(),
        metavar="NAME:TYPE",
    )
    add_option("data", "--data", "the data folder", required=True)
    add_option(
        "output", "--output", "new folder for the result as Parquet (default: print it)"
    )
    return dict(groups)
