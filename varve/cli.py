"""The command line. Results are written to ``--output`` by the executors, never gathered here."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from varve.functions.text import parse_integer
from varve.plans.datasets import MARKET_SERIES, TASK_RUNS
from varve.plans.feeds.activity import log_activities
from varve.plans.feeds.market import extract_series
from varve.plans.posts.elements import REFRESH_INTERVAL
from varve.plans.posts.history import PostsHistory, run_posts_pipeline
from varve.plans.posts.landing import LOAD_TIMEZONE, PostsLanding, PostsService
from varve.plans.posts.lookup import lookup_posts
from varve.plans.registry import discover_jobs
from varve.plans.travel.daily import (
    FeedSettings,
    TravelLocations,
    TravelWarehouse,
    full_reload,
    run_backfill,
    run_daily,
)
from varve.plans.travel.dimensions import TableNames
from varve.plans.travel.files import UPLOAD_GLOB, find_rejects
from varve.plans.travel.restatement import RestatedTables
from varve.plans.travel.retention import RETENTION_DAYS, purge_expired_rows
from varve.plans.travel.streams import POLL_INTERVAL, start_file_ingest
from varve.plans.views import build_posts_views, register_views, build_travel_views
from varve.session import build_session, temporary_tables
from varve.sources.csv import CsvFormat
from varve.sources.deliveries import (
    read_matching_files,
    number_lines,
    list_pending_files,
)
from varve.sources.text import to_json_records
from varve.streaming.run_log import get_run_history
from varve.streaming.sources import read_append_stream

Arguments = argparse.Namespace


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _get_trigger_interval(args: Arguments) -> str | None:
    return None if args.once else args.interval


def _build_locations(args: Arguments) -> TravelLocations:
    return TravelLocations(args.drop, args.stage, args.archive, args.tables)


def _build_csv_format(args: Arguments) -> CsvFormat:
    return CsvFormat(args.separator, args.quote, args.header_lines)


def _build_feed_settings(args: Arguments) -> FeedSettings:
    names = args.schema and TableNames(
        args.schema, args.history_table, args.latest_table
    )
    return FeedSettings(args.pattern, _build_csv_format(args), names)


def _build_warehouse(spark: SparkSession, args: Arguments) -> TravelWarehouse:
    return TravelWarehouse(spark, _build_locations(args), _build_feed_settings(args))


def _travel_daily(spark: SparkSession, args: Arguments) -> None:
    """Stage, load and archive new travel files, and update the history and the latest state."""
    run_daily(spark, _build_locations(args), _build_feed_settings(args))


def _travel_reload(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the stage and all travel tables from every delivered file."""
    full_reload(spark, _build_locations(args), _build_feed_settings(args))


def _travel_backfill(spark: SparkSession, args: Arguments) -> None:
    """Splice the rows that were set aside as late into the history."""
    run_backfill(spark, _build_locations(args), _build_feed_settings(args))


def _travel_rollback(spark: SparkSession, args: Arguments) -> None:
    """Withdraw one day's load from the history and the latest state, keeping all later loads."""
    warehouse = _build_warehouse(spark, args)
    warehouse.dimensions.withdraw(args.day, warehouse.reserve_batch())


def _travel_purge(spark: SparkSession, args: Arguments) -> None:
    """Write the travel tables without lapsed people and long-closed versions into --purged."""
    warehouse = _build_warehouse(spark, args)
    raw = warehouse.area.raw.read()
    tables = warehouse.dimensions
    report = purge_expired_rows(
        raw, tables.read_history(), tables.read_latest(), args.purged, args.days
    )
    _write_or_show(report, args.output)


def _travel_restate(spark: SparkSession, args: Arguments) -> None:
    """Load a feed in which a file that is delivered again replaces its earlier rows."""
    tables = RestatedTables(spark, args.tables, _build_csv_format(args))
    tables.apply(list_pending_files(spark, args.drop, args.pattern))


def _travel_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a query over the stage and the travel tables. SHOW VIEWS lists their names."""
    register_views(build_travel_views(_build_warehouse(spark, args)))
    _write_or_show(spark.sql(args.query), args.output)


def _travel_watch(spark: SparkSession, args: Arguments) -> None:
    """Stream arriving travel files into the raw table, and on into history and latest state."""
    warehouse = _build_warehouse(spark, args)
    start_file_ingest(
        warehouse, _get_trigger_interval(args), max_files=args.max_files
    ).awaitTermination()


def _travel_check(spark: SparkSession, args: Arguments) -> None:
    """Report the fields of the waiting travel files that a load would reject."""
    lines = number_lines(read_matching_files(spark, args.drop, args.pattern))
    _write_or_show(
        find_rejects(lines, args.pattern, _build_csv_format(args)), args.output
    )


def _posts_load(spark: SparkSession, args: Arguments) -> None:
    """Fetch the posts of a range of users, land them, and update the flagged history."""
    service = PostsService(args.url, connections=args.connections)
    landing_folder = f"{args.tables}/landing"
    landing = PostsLanding(spark, landing_folder)
    users = spark.range(args.first_user, args.last_user + 1).toDF("user_id")
    if args.only_failed:
        users = users.join(landing.failing_users(), "user_id", "left_semi")
    requests = landing.new_requests(users)
    if args.land_only:
        landing.load(requests, service, args.zone)
    else:
        run_posts_pipeline(
            requests,
            service,
            landing_folder,
            f"{args.tables}/history",
            args.zone,
            args.name,
        )


def _posts_refresh(spark: SparkSession, args: Arguments) -> None:
    """Keep the flagged history up to date from what posts-load --land-only lands."""
    raw_stream = read_append_stream(PostsLanding(spark, f"{args.tables}/landing").raw)
    history = PostsHistory(spark, f"{args.tables}/history", name=args.name)
    history.start(raw_stream, _get_trigger_interval(args)).awaitTermination()


def _posts_lookup(spark: SparkSession, args: Arguments) -> None:
    """Write the posts of one user or of all as JSON lines, current ones first."""
    target = PostsHistory(spark, f"{args.tables}/history").target.read()
    to_json_records(lookup_posts(target, args.user_id, args.extract_type)).write.text(
        args.output
    )


def _posts_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a query over the posts tables. SHOW VIEWS lists their names."""
    landing = PostsLanding(spark, f"{args.tables}/landing")
    register_views(
        build_posts_views(landing, PostsHistory(spark, f"{args.tables}/history"))
    )
    _write_or_show(spark.sql(args.query), args.output)


def _activity_log(spark: SparkSession, args: Arguments) -> None:
    """Fetch activity suggestions into a text log, and report the responses without one."""
    _write_or_show(
        log_activities(spark.range(args.count), args.url, args.log), args.output
    )


def _market_extract(spark: SparkSession, args: Arguments) -> None:
    """Extract one metric from --start up to but excluding --end."""
    series = spark.read.schema(MARKET_SERIES.schema).parquet(args.series)
    _write_or_show(
        extract_series(series, args.metric, args.start, args.end, args.symbols),
        args.output,
    )


def _task_history(spark: SparkSession, args: Arguments) -> None:
    """List the runs of one task or of all, newest first."""
    runs = spark.read.schema(TASK_RUNS.schema).parquet(
        args.runs, recursiveFileLookup=True
    )
    _write_or_show(
        get_run_history(runs, args.task).orderBy("task_name", "recency"), args.output
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run one of the jobs that "varve jobs" lists over a folder of Parquet tables."""
    _write_or_show(discover_jobs()[args.job](spark, args.data), args.output)


def _print_jobs() -> None:
    def summary(documented: object) -> str:
        return inspect.getdoc(documented).splitlines()[0]

    for module, jobs in groupby(discover_jobs().values(), inspect.getmodule):
        print(summary(module))
        for job in jobs:
            print(f"  {job.__name__:36}{summary(job)}")


def _optional_user(text: str) -> int | None:
    return parse_integer(text) if text else None


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="varve")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "jobs", help="List the jobs that run over a folder of Parquet tables."
    )

    def command(action: Callable, *required: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for option in required:
            options.add_argument(f"--{option}", required=True)
        return options

    def reporting(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--output", help="a new Parquet folder; else the first rows are shown"
        )
        return options

    def streaming(options: argparse.ArgumentParser, interval: str) -> None:
        options.add_argument("--interval", default=interval)
        options.add_argument(
            "--once", action="store_true", help="stop when nothing is waiting"
        )

    def reading_files(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--pattern", default=UPLOAD_GLOB, help="file names, with * and ?"
        )
        options.add_argument("--separator", default=CsvFormat.separator)
        options.add_argument("--quote", help="the character that may enclose fields")
        options.add_argument("--header-lines", type=int, default=CsvFormat.header_lines)
        return options

    def travel(action: Callable, *required: str) -> argparse.ArgumentParser:
        options = reading_files(
            command(action, "drop", "stage", "archive", "tables", *required)
        )
        options.add_argument(
            "--schema", help="publish the two tables in this catalog schema"
        )
        options.add_argument("--history-table", default=TableNames.history)
        options.add_argument("--latest-table", default=TableNames.latest)
        return options

    def named(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--name", help="publish the history in the catalog as schema.table"
        )
        return options

    travel(_travel_daily)
    travel(_travel_reload)
    travel(_travel_backfill)
    travel(_travel_rollback).add_argument(
        "--day", type=date.fromisoformat, required=True
    )
    purging = reporting(travel(_travel_purge, "purged"))
    purging.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="the retention period"
    )
    reporting(travel(_travel_sql)).add_argument("query")
    watch = travel(_travel_watch)
    watch.add_argument(
        "--max-files", type=int, help="the most files that one trigger loads"
    )
    streaming(watch, POLL_INTERVAL)
    reporting(reading_files(command(_travel_check, "drop")))
    reading_files(command(_travel_restate, "drop", "tables"))

    load = named(command(_posts_load, "tables"))
    load.add_argument("--url", required=True, help="with {user_id} in it")
    load.add_argument("--first-user", type=int, required=True)
    load.add_argument("--last-user", type=int, required=True)
    load.add_argument("--zone", default=LOAD_TIMEZONE)
    load.add_argument(
        "--connections", type=int, help="the most calls to the service at once"
    )
    load.add_argument(
        "--only-failed", action="store_true", help="users whose last fetch failed"
    )
    load.add_argument(
        "--land-only", action="store_true", help="leave the history to posts-refresh"
    )
    streaming(named(command(_posts_refresh, "tables")), REFRESH_INTERVAL)
    lookup = command(_posts_lookup, "tables", "output")
    lookup.add_argument("--user-id", type=_optional_user)
    lookup.add_argument("--extract-type", help='"latest" keeps only current posts')
    reporting(command(_posts_sql, "tables")).add_argument("query")

    reporting(command(_activity_log, "url", "log")).add_argument(
        "--count", type=int, default=1
    )
    extract = reporting(command(_market_extract, "series", "metric"))
    extract.add_argument("--start", type=date.fromisoformat, required=True)
    extract.add_argument("--end", type=date.fromisoformat, required=True)
    extract.add_argument("--symbols", nargs="+")
    reporting(command(_task_history, "runs")).add_argument("--task")
    reporting(command(_run, "data")).add_argument(
        "job", choices=discover_jobs(), metavar="job"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        _print_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.command)
    with temporary_tables(spark):
        args.action(spark, args)
