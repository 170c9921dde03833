"""Command-line interface. Commands exit with status 1 if a load, model or check ends in an error."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import AS_OF_SETTING, FIRST_DAY_SETTING, LAST_DAY_SETTING
from lakemart.functions.keys import KEY_FUNCTIONS
from lakemart.ingest.reconciliation import (
    find_differences,
    repair_differences,
    read_database_snapshot,
)
from lakemart.ingest.tasks import TASKS, Feeds, adopt, ingest
from lakemart.plans.refresh import refresh_warehouse
from lakemart.plans.staging import (
    preview,
    register_staging_views,
    read_warehouse_sources,
)
from lakemart.plans.star import (
    MODELS,
    StarSchema,
    count_models,
    register_marts,
    read_stored_models,
)
from lakemart.quality.checks import run_checks
from lakemart.quality.suites import SUITES, get_suite_checks
from lakemart.registry import REPORT_PACKAGES, get_jobs
from lakemart.session import build_session, apply_default_settings
from lakemart.sources.tables import MissingColumnsError
from lakemart.storage.table import ConcurrentWriteError, MissingTableError
from lakemart.storage.warehouse import RESULTS_SETTING, Warehouse
from lakemart.streaming.batches import run_available_now
from lakemart.streaming.streams import STREAMS

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], bool]
# Logged without a traceback, since their messages already explain the problem with the input or warehouse.
USER_FACING_ERRORS = (
    MissingTableError,
    MissingColumnsError,
    ConcurrentWriteError,
    FileExistsError,
)
# CLI options that are passed to jobs through the Spark session config.
OPTION_SETTINGS = {
    "warehouse": RESULTS_SETTING,
    "first_day": FIRST_DAY_SETTING,
    "last_day": LAST_DAY_SETTING,
    "as_of": AS_OF_SETTING,
}


def adopt_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Bootstrap a warehouse from a previous warehouse's tables and watermarks in the data folder."""
    _show(
        adopt(
            Warehouse(spark, options.warehouse), Feeds(spark, options.data)
        ).marks.read()
    )
    return True


def ingest_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Incrementally load data from the database, the campaign folder and the weather feed."""
    warehouse = Warehouse(spark, options.warehouse)
    report = ingest(
        warehouse,
        _create_feeds(spark, options),
        datetime.now(UTC),
        options.task or TASKS,
    )
    _show(warehouse.marks.read())
    return report.succeeded


def build_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild the star schema from the loaded tables."""
    warehouse = Warehouse(spark, options.warehouse)
    report = _create_star_schema(spark, options).build(
        warehouse, read_warehouse_sources(warehouse), options.model or MODELS
    )
    if report.tables:
        _show(count_models(report.tables))
    return not report.errors


def check_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run data quality checks on the loaded tables and the star schema."""
    warehouse = Warehouse(spark, options.warehouse)
    checks = [
        check for suite in options.suite or SUITES for check in get_suite_checks(suite)
    ]
    report = run_checks(
        spark, checks, read_warehouse_sources(warehouse) | read_stored_models(warehouse)
    )
    results = warehouse.table("checks.latest").overwrite(report.to_frame())
    warehouse.table("checks.history").append(
        results.withColumn("checked_at", F.current_timestamp())
    )
    _show(results.filter("status != 'pass'"), len(checks))
    return not report.has_errors


def refresh_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run ingest, build and check, in that order."""
    warehouse = Warehouse(spark, options.warehouse)
    report = refresh_warehouse(
        warehouse,
        _create_feeds(spark, options),
        datetime.now(UTC),
        star=_create_star_schema(spark, options),
    )
    _show(report.by_model())
    return report.loads.succeeded and not report.checks.has_errors


def reconcile_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compare the loaded tables with a full order database snapshot. Fail on differences unless --repair is set."""
    warehouse = Warehouse(spark, options.warehouse)
    snapshot = read_database_snapshot(Feeds(spark, options.data).shop())
    differences = find_differences(warehouse, snapshot)
    _show(
        differences.groupBy("table_name", "difference")
        .count()
        .orderBy("table_name", "difference")
    )
    if options.repair:
        repair_differences(warehouse, snapshot, differences, datetime.now(UTC))
    return options.repair or differences.isEmpty()


def stream_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Stream landing files from the last checkpoint until caught up, or indefinitely with --every."""
    warehouse = Warehouse(spark, options.warehouse)
    stream = STREAMS[options.stream]
    writer = stream.follow(
        options.landing, warehouse, warehouse, options.files_per_batch
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)
    _show(stream.result(warehouse))
    return True


def report_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a report or model on the loaded tables, and write its result to reports.<name>."""
    warehouse = Warehouse(spark, options.warehouse)
    _show(
        warehouse.table(f"reports.{options.report}").overwrite(
            get_jobs()[options.report](spark, warehouse)
        )
    )
    return True


def sql_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a SQL statement with the marts and staging views registered by name."""
    warehouse = Warehouse(spark, options.warehouse)
    register_staging_views(read_warehouse_sources(warehouse))
    register_marts(warehouse)
    _show(spark.sql(options.statement), options.rows)
    return True


def show_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Print the first rows of a table, ordered by its first column."""
    df = Warehouse(spark, options.warehouse).table(options.table).read()
    _show(preview(df, df.columns[0], options.rows), options.rows)
    return True


def compact_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compact a table, range-partitioning it by key, and print the paths it no longer references."""
    table = Warehouse(spark, options.warehouse).table(options.table)
    table.compact(*options.key)
    print(*table.unused_paths(), sep="\n")
    return True


def run_command(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a job on a data folder and preview its result, or write the full result to --output."""
    result = get_jobs()[options.job](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)
    return True


def describe_jobs() -> str:
    """Return one line per job with its name and docstring summary."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in sorted(get_jobs().items())
    }
    return "\n".join(f"{name:30} {summary}" for name, summary in summaries.items())


def build_parser() -> argparse.ArgumentParser:
    warehouse, data, feeds, calendar, star = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    data.add_argument(
        "--data",
        required=True,
        help="a folder with one <table>.parquet per input table",
    )
    feeds.add_argument(
        "--drop-folder",
        help="read campaign CSV files from here, not from the data folder",
    )
    feeds.add_argument(
        "--weather-url",
        help="ask this service for weather, in place of the landed answers",
    )
    calendar.add_argument(
        "--first-day", type=date.fromisoformat, help="of the calendar, as 2027-01-01"
    )
    calendar.add_argument("--last-day", type=date.fromisoformat, help="of the calendar")
    star.add_argument(
        "--keys",
        choices=KEY_FUNCTIONS,
        default="xxhash",
        help="the hash behind the surrogate keys",
    )

    parser = argparse.ArgumentParser("lakemart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("adopt", adopt_command, warehouse, data)
    add_command("ingest", ingest_command, warehouse, data, feeds).add_argument(
        "--task", action="append", choices=TASKS
    )
    add_command("build", build_command, warehouse, calendar, star).add_argument(
        "--model", action="append", choices=MODELS
    )
    add_command("check", check_command, warehouse).add_argument(
        "--suite", action="append", choices=SUITES
    )
    add_command("refresh", refresh_command, warehouse, data, feeds, calendar, star)
    reconcile = add_command("reconcile", reconcile_command, warehouse, data)
    reconcile.add_argument(
        "--repair", action="store_true", help="merge the missing and changed rows"
    )
    stream = add_command("stream", stream_command, warehouse, calendar)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="a folder with one subfolder of arriving files per feed",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    )
    report = add_command("report", report_command, warehouse, calendar)
    report.add_argument(
        "report",
        choices=get_jobs(REPORT_PACKAGES),
        metavar="name",
        help="such as sales_by_month",
    )
    today = datetime.now(UTC).date()
    report.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="up to when the orders are loaded",
    )
    sql = add_command("sql", sql_command, warehouse)
    sql.add_argument("statement", help="such as 'SELECT count(*) FROM fct_orders'")
    sql.add_argument("--rows", type=int, default=20)
    show = add_command("show", show_command, warehouse)
    show.add_argument("table", help="such as raw.orders or marts.fct_orders")
    show.add_argument("--rows", type=int, default=10)
    compact = add_command("compact", compact_command, warehouse)
    compact.add_argument("table")
    compact.add_argument(
        "key", nargs="*", help="the columns that the table is merged on"
    )
    run = add_command("run", run_command, data, calendar)
    run.add_argument(
        "job", choices=get_jobs(), metavar="job", help="see the command jobs"
    )
    run.add_argument(
        "--warehouse",
        help="where the job replaces its models and quarantines; by default a new one",
    )
    run.add_argument("--output", help="a new folder to write the result to, as Parquet")
    subparsers.add_parser(
        "jobs", help="List the jobs that the command run offers."
    ).set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command is None:
        print(describe_jobs())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakemart").setLevel(logging.INFO)
    try:
        return 0 if options.command(_create_session(options), options) else 1
    except USER_FACING_ERRORS as error:
        log.error("%s", error)
        return 1


def _create_session(options: argparse.Namespace) -> SparkSession:
    """Create an isolated Spark session whose config passes the warehouse and calendar options to jobs."""
    spark = build_session().newSession()
    apply_default_settings(spark)
    for option, config_key in OPTION_SETTINGS.items():
        if value := vars(options).get(option):
            spark.conf.set(config_key, str(value))
    return spark


def _create_feeds(spark: SparkSession, options: argparse.Namespace) -> Feeds:
    return Feeds(spark, options.data, options.drop_folder, options.weather_url)


def _create_star_schema(spark: SparkSession, options: argparse.Namespace) -> StarSchema:
    return StarSchema(spark, key=KEY_FUNCTIONS[options.keys])


def _show(rows: DataFrame, count: int = 20) -> None:
    rows.show(count, truncate=60)
