"""Streaming jobs exposed as queries over a data directory.

Each query replays a stored table in several micro-batches into a new scratch lake, and returns the job's
output once the stream has terminated.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wastelens.plans.land import read_landed_sheets
from wastelens.plans.load import read_warehouse
from wastelens.schemas import DATE_COLUMNS, PRICE, RAW_COLUMNS
from wastelens.sources.lake import Lake
from wastelens.sources.tables import TABLE_SCHEMAS, read_table, table_path
from wastelens.streaming import totals, updates
from wastelens.streaming.items import LatestItems
from wastelens.streaming.landing import land_arriving_sheets, lines_in_table
from wastelens.streaming.runner import await_all, replay
from wastelens.streaming.warehouse import (
    LIVE_TABLE,
    start_ingestion_streams,
    get_ingestion_report,
)

log = logging.getLogger(__name__)


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV sheets as they arrive and return all landed rows."""
    lake = Lake.scratch(spark)
    read_lines = partial(lines_in_table, read_table(spark, data_dir, "source_lines"))
    land_arriving_sheets(
        _replay_table(spark, data_dir, "source_files"), read_lines, lake
    ).awaitTermination()
    return read_landed_sheets(spark, lake).select("file_id", *RAW_COLUMNS)


def stream_process_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw items as they arrive, append them to a day-partitioned table and return all its rows."""
    lake = Lake.scratch(spark)
    await_all(
        start_ingestion_streams(_replay_table(spark, data_dir, "waste_raw"), lake)
    )
    log.info(
        "The date check removed %d rows", get_ingestion_report(spark, lake).removed_rows
    )
    return read_warehouse(spark, lake, LIVE_TABLE)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per collection day and food type, updated incrementally as items arrive."""
    lake = Lake.scratch(spark)
    raw = _replay_table(
        spark, data_dir, "waste_raw", [*DATE_COLUMNS, "food_type", PRICE]
    )
    totals.keep_daily_totals(raw, lake).awaitTermination()
    return totals.daily_totals_table(spark, lake).read()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most wasted products per food type, updated incrementally as items arrive."""
    lake = Lake.scratch(spark)
    raw = _replay_table(
        spark, data_dir, "waste_raw", [*DATE_COLUMNS, "food_type", "food_detail"]
    )
    totals.keep_top_products(raw, lake).awaitTermination()
    return totals.top_products_table(spark, lake).read()


def stream_deduplicate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the update feed and return the resulting message log."""
    lake = Lake.scratch(spark)
    updates.log_updates(
        _replay_table(spark, data_dir, "waste_updates"), lake
    ).awaitTermination()
    return updates.read_update_log(spark, lake)


def stream_upsert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert items from the update feed and return the latest state of each, excluding withdrawn items."""
    items = LatestItems(spark, Lake.scratch(spark))
    items.follow(_replay_table(spark, data_dir, "waste_updates")).awaitTermination()
    return items.read()


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's date quality metrics per sliding one-hour window, with an alert on high reject rates."""
    lake = Lake.scratch(spark)
    updates.monitor_rejects(
        _replay_table(spark, data_dir, "waste_updates"), lake
    ).awaitTermination()
    return updates.reject_windows_table(spark, lake).read()


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route updates to the live or backfill folder and return each route's counts per collection day."""
    lake = Lake.scratch(spark)
    updates.route_updates(
        _replay_table(spark, data_dir, "waste_updates"), lake
    ).awaitTermination()
    return updates.summarize_routing(spark, lake)


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Collection[str] | None = None,
) -> DataFrame:
    schema = StructType(
        [
            field
            for field in TABLE_SCHEMAS[table]
            if columns is None or field.name in columns
        ]
    )
    return replay(spark, table_path(data_dir, table), schema)
