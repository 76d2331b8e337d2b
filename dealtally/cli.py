"""Command line: refresh the warehouse, load a database, run a query or start a streaming job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dealtally.model import REPORTING_QUARTER, Period
from dealtally.plans.load import FeedLocations, load_feeds_to_database
from dealtally.plans.publish import refresh_and_report
from dealtally.sources.database import Database
from dealtally.sources.layouts import BOOKINGS, DEAL_HISTORY, FEED_FILES, FEEDS
from dealtally.sources.warehouse import Warehouse
from dealtally.streaming import bookings, deals, file_intake, won_deals
from dealtally.streaming.job import read_landing_stream

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans",
    "intake",
    "audits",
    "analytics",
    "incremental",
    "streaming",
    "graphs",
    "estimates",
    "models",
)
# Streaming jobs that only require landing directories, each with its source tables.
_STREAMS = {
    "clean-bookings": (bookings.CleanBookingsStream, [BOOKINGS]),
    "daily-pacing": (bookings.DailyPacingStream, [BOOKINGS]),
    "failure-rate": (bookings.FailureRateStream, [BOOKINGS]),
    "dedup-history": (deals.DedupHistoryStream, [DEAL_HISTORY]),
    "deal-tracker": (deals.DealTrackerStream, [DEAL_HISTORY]),
    "won-deals": (won_deals.WonDealMatchingStream, [DEAL_HISTORY, BOOKINGS]),
    "file-intake": (file_intake.FileIntakeStream, [FEED_FILES]),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"dealtally.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, reads_feeds: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if reads_feeds:
            for feed in FEEDS:
                flag = "--" + feed.name.replace("_", "-")
                subparser.add_argument(flag, required=True, help="CSV file or folder")
        return subparser

    refresh = add_command("refresh", _refresh, reads_feeds=True)
    refresh.add_argument(
        "--schema", required=True, help="schema to drop and fill again"
    )
    refresh.add_argument(
        "--root", help="folder for the schema, if not the catalog's own"
    )
    refresh.add_argument(
        "--output", required=True, help="folder for the dashboard extracts"
    )
    refresh.add_argument(
        "--start", type=date.fromisoformat, default=REPORTING_QUARTER.start
    )
    refresh.add_argument(
        "--end", type=date.fromisoformat, default=REPORTING_QUARTER.end
    )
    refresh.add_argument("--sql", help="query to run on the refreshed tables and views")

    database = add_command("load-database", _load_database, reads_feeds=True)
    database.add_argument("--schema", required=True, help="database schema to fill")
    database.add_argument(
        "--jdbc", required=True, type=Path, help="JSON file of JDBC options"
    )

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument("data", help="folder of raw Parquet tables")
    run.add_argument("--output", help="new folder for the result, as Parquet")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="has a folder of Parquet files per table"
    )
    stream.add_argument(
        "--location", required=True, help="folder for tables and checkpoint"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def _refresh(args: argparse.Namespace) -> None:
    """Load the four CSV feeds, publish the reports and write the dashboard extracts."""
    period = Period(args.start, args.end)
    warehouse = Warehouse(_get_spark_session(), args.schema, args.root)
    _show(refresh_and_report(_get_feed_locations(args), warehouse, period, args.output))
    if args.sql:
        _show(warehouse.sql_read(args.sql))


def _load_database(args: argparse.Namespace) -> None:
    """Load the four CSV feeds and the issue log into a relational database."""
    jdbc_options = json.loads(args.jdbc.read_text(encoding="utf-8"))
    database = Database(_get_spark_session(), jdbc_options, args.schema)
    _show(
        load_feeds_to_database(
            _get_feed_locations(args).read_cleaned(database.spark), database
        )
    )


def _list(args: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__}")


def _run(args: argparse.Namespace) -> None:
    """Run a query and show its first rows, or write the full result to Parquet."""
    result = discover_queries()[args.query](_get_spark_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    spark = _get_spark_session()
    job_class, table_specs = _STREAMS[args.job]
    streams = [
        read_landing_stream(spark, f"{args.landing}/{table.name}", table)
        for table in table_specs
    ]
    job_class(spark, args.location).start(*streams, every=args.every).awaitTermination()


def _get_feed_locations(args: argparse.Namespace) -> FeedLocations:
    return FeedLocations(**{feed.name: getattr(args, feed.name) for feed in FEEDS})


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("dealtally").getOrCreate()


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)
