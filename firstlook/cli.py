"""Profile tables, load and report on CSV files, and keep the epidemic panel current."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstlook.catalog import discover_queries
from firstlook.jobs import cleaning, loading, panel, reports
from firstlook.session import get_session
from firstlook.sources.csv_scan import scan_csv
from firstlook.storage.output import Output, publish
from firstlook.streaming import counters, ingest
from firstlook.streaming.panel import daily_totals, follow_feed, top_locations
from firstlook.streaming.runner import Inbox

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], Output | DataFrame]

LOADERS = {
    "listings": loading.load_listings,
    "crime": loading.load_crime,
    "epidemic": loading.load_epidemic,
}

REPORTS = {
    "listings": reports.listings_report,
    "crime": reports.crime_report,
    "epidemic": reports.epidemic_report,
    "shares": reports.share_price_report,
    "csv": reports.csv_report,
}

STREAMS = {
    "panel": partial(follow_feed, views=[daily_totals, top_locations]),
    "feed-quality": counters.feed_quality,
    "listing-prices": counters.listing_prices,
    "listing-files": ingest.ingest_listings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its result or what it published."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("firstlook").setLevel(logging.INFO)
    result = arguments.run(get_session(arguments.master), arguments)
    if isinstance(result, Output):
        state = {
            "tables": {name: result.paths(name) for name in result.names},
            "notes": result.notes,
            "superseded": result.superseded_folders(),
        }
        print(json.dumps(state, indent=2))
    else:
        result.show(arguments.rows, truncate=False)


def _query(spark: SparkSession, arguments: Arguments) -> Output | DataFrame:
    """Run a ready-made query on a data folder."""
    result = discover_queries()[arguments.name](spark, arguments.data_dir)
    return (
        publish(arguments.output, **{arguments.name: result})
        if arguments.output
        else result
    )


def _show(spark: SparkSession, arguments: Arguments) -> Output | DataFrame:
    """List what an output folder holds, or print one of its tables."""
    output = Output(spark, arguments.output)
    return output.read(arguments.table) if arguments.table else output


def _profile(spark: SparkSession, arguments: Arguments) -> Output:
    """Profile any Parquet table or folder of CSV files."""
    read = partial(scan_csv, spark) if arguments.csv else spark.read.parquet
    return reports.profile_report(read(arguments.input), arguments.output)


def _load(spark: SparkSession, arguments: Arguments) -> Output:
    """Load a folder of CSV files into a typed table, setting bad records aside."""
    return LOADERS[arguments.subject](spark, arguments.input, arguments.output)


def _report(spark: SparkSession, arguments: Arguments) -> Output:
    """Run an analysis from a folder of CSV files to written report tables."""
    options = {"report_date": arguments.date} if arguments.subject == "epidemic" else {}
    return REPORTS[arguments.subject](
        spark, arguments.input, arguments.output, **options
    )


def _clean(spark: SparkSession, arguments: Arguments) -> Output:
    """Write an epidemic panel without negative daily deaths, with an audit."""
    return cleaning.clean_panel(spark.read.parquet(arguments.input), arguments.output)


def _tidy(spark: SparkSession, arguments: Arguments) -> Output:
    """Write each listing once, with uniform spellings and without impossible prices."""
    return cleaning.clean_listings(
        spark.read.parquet(arguments.input), arguments.output
    )


def _prune(spark: SparkSession, arguments: Arguments) -> Output:
    """Write any Parquet table without its mostly missing columns."""
    table = spark.read.parquet(arguments.input)
    return cleaning.prune_columns(table, arguments.output, arguments.max_missing_share)


def _merge(spark: SparkSession, arguments: Arguments) -> Output:
    """Merge updates into a written copy of the epidemic panel."""
    tables = map(spark.read.parquet, [arguments.panel, arguments.updates])
    return panel.merge_updates(*tables, arguments.output)


def _refresh(spark: SparkSession, arguments: Arguments) -> Output:
    """Apply the daily releases not yet applied, and publish each one's ranking."""
    tables = map(spark.read.parquet, [arguments.panel, arguments.updates])
    return panel.refresh(
        *tables, arguments.output, arguments.through, arguments.days_per_step
    )


def _stream(spark: SparkSession, arguments: Arguments) -> Output:
    """Keep tables current from the files that arrive in a folder."""
    inbox = Inbox(arguments.input, arguments.files_per_batch, arguments.poll_every)
    return STREAMS[arguments.subject](spark, inbox, arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firstlook", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a table to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the ready-made queries.")

    def add(
        run: Command, *paths: str, subjects: dict | None = None
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=_get_docstring_summary(run)
        )
        command.set_defaults(run=run)
        if subjects:
            command.add_argument("subject", choices=subjects)
        for path in paths:
            command.add_argument(path)
        return command

    query = add(_query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="publish the result in this folder instead of printing it"
    )
    add(_show, "output").add_argument("table", nargs="?")
    add(_profile, "input", "output").add_argument(
        "--csv", action="store_true", help="the input is a folder of CSV files"
    )
    add(_load, "input", "output", subjects=LOADERS)
    add(_report, "input", "output", subjects=REPORTS).add_argument(
        "--date",
        type=date.fromisoformat,
        help="the epidemic report's day; the latest by default",
    )
    add(_clean, "input", "output")
    add(_tidy, "input", "output")
    add(_prune, "input", "output").add_argument(
        "--max-missing-share", type=float, default=0.5
    )
    add(_merge, "panel", "updates", "output")
    refresh = add(_refresh, "panel", "updates", "output")
    refresh.add_argument("--days-per-step", type=int, default=panel.DAYS_PER_BATCH)
    refresh.add_argument(
        "--through",
        type=date.fromisoformat,
        help="the last publication day that is complete",
    )
    stream = add(_stream, "input", "output", subjects=STREAMS)
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    stream.add_argument(
        "--poll-every", help="keep running, and look for files at this interval"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
