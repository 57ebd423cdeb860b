"""Ingest, clean, store and analyse records of food found in retailers' trash."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wastelens import registry
from wastelens.plans.compaction import ROWS_PER_FILE, compact_days
from wastelens.plans.corrections import correct_landed
from wastelens.plans.land import land
from wastelens.plans.load import attach_warehouse, load_warehouse, read_warehouse
from wastelens.plans.lock import sole_writer
from wastelens.plans.process import process_landed, process_raw
from wastelens.plans.publish import REPORTS, publish_reports
from wastelens.plans.refresh import refresh
from wastelens.plans.retention import RETENTION_DAYS, expire_deliveries
from wastelens.plans.star import StarModel
from wastelens.schemas import DROPPED_COLUMNS, RAW_SCHEMA, UPDATE_SCHEMA
from wastelens.session import build_session
from wastelens.sources.files import read_archive_files, read_sheet_files
from wastelens.sources.lake import DEFAULT_TABLE, Lake
from wastelens.sources.sheets import Sheets
from wastelens.sources.tables import delivered_sheets
from wastelens.streaming import totals, updates
from wastelens.streaming.items import LatestItems
from wastelens.streaming.landing import (
    land_arriving_sheets,
    lines_in_files,
    watch_folder,
)
from wastelens.streaming.runner import await_all, read_file_stream
from wastelens.streaming.warehouse import start_ingestion_streams

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job reports are printed as a single line of JSON."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wastelens").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in registry.queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    arguments.run(build_session(arguments.master), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wastelens", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument("--lake", required=True, help="root folder of the lake")
    lake_options.add_argument(
        "--database", default="default", help="catalog database of the tables"
    )
    table_options = argparse.ArgumentParser(add_help=False)
    table_options.add_argument(
        "--table",
        default=DEFAULT_TABLE,
        help="name of the data set (default: %(default)s)",
    )
    source_options = argparse.ArgumentParser(add_help=False)
    sources = source_options.add_mutually_exclusive_group(required=True)
    sources.add_argument(
        "--csv", metavar="PATH", help="a CSV file, or a folder of them"
    )
    sources.add_argument(
        "--zip", metavar="PATH", help="a zip archive, or a folder of them"
    )
    sources.add_argument(
        "--data",
        metavar="FOLDER",
        help="a folder with the tables source_files and source_lines",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_cmd = add_command(
        "refresh", _refresh, source_options, lake_options, table_options
    )
    refresh_cmd.add_argument(
        "--run-id", help="give the same one again to resume a run that was stopped"
    )
    add_command("land", _land, source_options, lake_options, table_options)
    process_cmd = add_command("process", _process, lake_options, table_options)
    process_cmd.add_argument(
        "--raw", metavar="PATH", help="raw Parquet data (default: what was landed)"
    )
    process_cmd.add_argument(
        "--drop",
        nargs="*",
        default=DROPPED_COLUMNS,
        metavar="COLUMN",
        help="columns to drop",
    )
    process_cmd.add_argument(
        "--replace", action="store_true", help="replace an existing processed folder"
    )
    add_command("load", _load, lake_options, table_options)
    publish_cmd = add_command("publish", _publish, lake_options, table_options)
    publish_cmd.add_argument(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=list(REPORTS),
        help="default: all",
    )
    add_command("star", _star, lake_options, table_options)
    correct_cmd = add_command("correct", _correct, lake_options, table_options)
    correct_cmd.add_argument(
        "--updates", required=True, metavar="PATH", help="Parquet data with the updates"
    )
    correct_cmd.add_argument(
        "--compact",
        action="store_true",
        help="also write out the merged raw table in full",
    )
    compact_cmd = add_command("compact", _compact, lake_options, table_options)
    compact_cmd.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    add_command("unused", _unused, lake_options, table_options)
    expire_cmd = add_command("expire", _expire, lake_options, table_options)
    expire_cmd.add_argument(
        "--now", type=dt.datetime.fromisoformat, help="the present moment in UTC"
    )
    expire_cmd.add_argument("--keep-days", type=int, default=RETENTION_DAYS)
    stream_cmd = add_command("stream", _stream, lake_options)
    stream_cmd.add_argument(
        "feed",
        choices=["sheets", "items", "updates"],
        help="what arrives in the folder",
    )
    stream_cmd.add_argument("--folder", required=True, help="the folder to watch")
    stream_cmd.add_argument(
        "--every",
        help="such as '1 minute'; without it, stop once the folder is worked off",
    )
    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name",
        choices=registry.queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    query_cmd.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder with the input tables",
    )
    query_cmd.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result here instead of showing rows",
    )
    subparsers.add_parser("list", help="Show the queries and what they return.")
    return parser


def _lake(arguments: Arguments) -> Lake:
    return Lake(arguments.lake, arguments.database)


def _source(spark: SparkSession, arguments: Arguments) -> Sheets | DataFrame:
    """Read the source data. Exit if it is empty, so that a wrong path cannot wipe the landed items."""
    if arguments.zip:
        source = accepted_df = read_archive_files(spark, arguments.zip)
    else:
        source = (
            read_sheet_files(spark, arguments.csv)
            if arguments.csv
            else delivered_sheets(spark, arguments.data)
        )
        accepted_df = source.accepted()
    if accepted_df.isEmpty():
        raise SystemExit(
            f"Nothing to land in {arguments.zip or arguments.csv or arguments.data}"
        )
    return source


def _print_report(report: object) -> None:
    print(json.dumps(asdict(report), default=str))


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Run the full pipeline: land, process and load."""
    _print_report(
        refresh(
            spark,
            _source(spark, arguments),
            _lake(arguments),
            arguments.table,
            arguments.run_id,
        )
    )


def _land(spark: SparkSession, arguments: Arguments) -> None:
    """Land source CSV files or zip archives as raw Parquet."""
    with sole_writer(spark, _lake(arguments), arguments.table):
        _print_report(
            land(_source(spark, arguments), _lake(arguments), arguments.table)
        )


def _process(spark: SparkSession, arguments: Arguments) -> None:
    """Clean raw Parquet data and write it to the processed folder."""
    lake, table = _lake(arguments), arguments.table
    process_fn = (
        partial(process_raw, spark, arguments.raw)
        if arguments.raw
        else partial(process_landed, spark)
    )
    with sole_writer(spark, lake, table):
        _print_report(process_fn(lake, table, arguments.drop, arguments.replace))


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the warehouse table from the processed folder."""
    with sole_writer(spark, _lake(arguments), arguments.table):
        _print_report(load_warehouse(spark, _lake(arguments), arguments.table))


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Compute the dashboard reports from the warehouse table and publish them."""
    _print_report(
        publish_reports(spark, _lake(arguments), arguments.table, arguments.reports)
    )


def _star(spark: SparkSession, arguments: Arguments) -> None:
    """Build a star schema (one fact table and three dimensions) from the warehouse table."""
    lake, table = _lake(arguments), arguments.table
    with sole_writer(spark, lake, table):
        _print_report(
            StarModel(spark, lake, table).build(read_warehouse(spark, lake, table))
        )


def _correct(spark: SparkSession, arguments: Arguments) -> None:
    """Merge updates into the raw items and rewrite the affected warehouse partitions."""
    updates_df = spark.read.schema(UPDATE_SCHEMA).parquet(arguments.updates)
    _print_report(
        correct_landed(updates_df, _lake(arguments), arguments.table, arguments.compact)
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact small files in the warehouse table's daily partitions."""
    lake, table = _lake(arguments), arguments.table
    with sole_writer(spark, lake, table):
        _print_report(
            compact_days(attach_warehouse(spark, lake, table), arguments.rows_per_file)
        )


def _unused(spark: SparkSession, arguments: Arguments) -> None:
    """List folders from superseded or failed loads that the warehouse table no longer references."""
    lake, table = _lake(arguments), arguments.table
    with sole_writer(spark, lake, table):
        print(
            json.dumps(
                {"folders": attach_warehouse(spark, lake, table).unused_folders()}
            )
        )


def _expire(spark: SparkSession, arguments: Arguments) -> None:
    """Remove deliveries older than the retention period from the raw layer."""
    now = arguments.now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _print_report(
        expire_deliveries(
            spark, _lake(arguments), now, arguments.table, arguments.keep_days
        )
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run the streaming jobs for a feed: sheets (CSV), raw items (Parquet) or updates (Parquet)."""
    lake = _lake(arguments)
    folder = arguments.folder
    interval = arguments.every
    if arguments.feed == "sheets":
        streams = [
            land_arriving_sheets(
                watch_folder(spark, folder), lines_in_files, lake, every=interval
            )
        ]
    elif arguments.feed == "items":
        feed_df = read_file_stream(spark, folder, RAW_SCHEMA)
        streams = start_ingestion_streams(feed_df, lake, every=interval)
        streams += [
            job(feed_df, lake, interval)
            for job in (totals.keep_daily_totals, totals.keep_top_products)
        ]
    else:
        feed_df = read_file_stream(spark, folder, UPDATE_SCHEMA)
        jobs = (updates.log_updates, updates.monitor_rejects, updates.route_updates)
        streams = [
            LatestItems(spark, lake).follow(feed_df, interval),
            *(job(feed_df, lake, interval) for job in jobs),
        ]
    await_all(streams)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a query over a folder of input tables."""
    result_df = registry.queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)
