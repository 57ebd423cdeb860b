"""Batch jobs exposed as queries over a data directory. Each runs in a new scratch lake and returns its output."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.functions.dates import is_in_days
from wastelens.functions.measures import item_count, price, total_value
from wastelens.plans import land, load, retention
from wastelens.plans.compaction import compact_days
from wastelens.plans.corrections import apply_corrections
from wastelens.plans.process import append_processed, read_processed
from wastelens.plans.product_totals import INITIAL_VERSION, ProductTotals
from wastelens.plans.raw_table import RawTable
from wastelens.plans.refresh import refresh
from wastelens.plans.sandbox import loaded_lake, processed_lake, warehouse_lake
from wastelens.plans.star import StarModel
from wastelens.quality.duplicates import diff_versions
from wastelens.schemas import DAY, RAW_COLUMNS
from wastelens.scratch import materialize
from wastelens.sources.catalog import FILE
from wastelens.sources.lake import Lake
from wastelens.sources.tables import (
    delivered_sheets,
    item_updates,
    processed_items,
    raw_items,
    read_table,
)

APPENDED_BATCHES = 4


def ingest_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV sheets as raw Parquet and return one row per well-formed record."""
    lake = Lake.scratch(spark)
    land.land_sheets(delivered_sheets(spark, data_dir), lake)
    return land.read_landed_sheets(spark, lake).select("file_id", *RAW_COLUMNS)


def ingest_archives_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and ingest the CSV files in the downloaded archives and return one row per well-formed record."""
    lake = Lake.scratch(spark)
    land.land_archives(read_table(spark, data_dir, "source_archives"), lake)
    return land.read_landed_archives(spark, lake)


def process_waste_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw items into the processed directory and return those that pass the date check."""
    return read_processed(spark, processed_lake(spark, data_dir))


def load_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the day-partitioned warehouse table from the processed directory and return its rows."""
    return load.read_warehouse(spark, loaded_lake(spark, data_dir))


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the delivered CSV sheets and return the warehouse table."""
    lake = Lake.scratch(spark)
    refresh(spark, delivered_sheets(spark, data_dir), lake)
    return load.read_warehouse(spark, lake)


def upsert_raw_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the raw table and return the merged table."""
    return _corrected_table(spark, data_dir, compact=True).read()


def raw_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the versions before and after the updates and return the added, removed and changed ids."""
    raw_table = _corrected_table(spark, data_dir, compact=False)
    latest_version = raw_table.latest()
    return diff_versions(*raw_table.touched_between(latest_version - 1, latest_version))


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the warehouse partitions affected by updates and return daily item counts before and after."""
    lake = warehouse_lake(spark, data_dir)
    RawTable(spark, lake).start(raw_items(spark, data_dir), by_day=True)
    warehouse = load.warehouse_table(spark, lake)
    before = materialize(
        warehouse.read().groupBy(DAY).agg(F.count("*").alias("items_before"))
    )
    report = apply_corrections(
        item_updates(spark, data_dir), lake, update_warehouse=True
    )
    after = (
        warehouse.read()
        .groupBy(DAY)
        .agg(F.count("*").alias("items_after"), F.sum(price()).alias("value_after"))
    )
    return _null_safe_full_join(before, after, DAY).select(
        DAY,
        is_in_days(DAY, report.touched_days).alias("touched"),
        F.zeroifnull("items_before").alias("items_before"),
        F.zeroifnull("items_after").alias("items_after"),
        "value_after",
    )


def product_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily updates incrementally to the product totals and return the initial and final counts."""
    totals = ProductTotals(spark, Lake.scratch(spark))
    totals.open(raw_items(spark, data_dir))
    totals.apply(item_updates(spark, data_dir))
    before = totals.versions.read(INITIAL_VERSION).select(
        "food_detail", F.col("items").alias("items_before")
    )
    after = totals.versions.read().toDF(
        "food_detail", "items_after", "early_items_after"
    )
    return _null_safe_full_join(before, after, "food_detail").fillna(0)


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire sheets at least 30 days older than the latest delivery and return rows per file before and after."""
    lake = Lake.scratch(spark)
    sheets = delivered_sheets(spark, data_dir)
    land.land_sheets(sheets, lake)

    def count_rows_per_file(alias: str) -> DataFrame:
        return (
            land.read_landed_sheets(spark, lake)
            .groupBy("file_id")
            .agg(F.count("*").alias(alias))
        )

    before = materialize(count_rows_per_file("rows_before"))
    now = sheets.files.agg(F.max("received_at")).first()[0] or dt.datetime.now()
    retention.expire_deliveries(spark, lake, now)
    age = retention.age_in_days(F.col("received_at"), now)
    return (
        sheets.accepted()
        .select(
            "file_id",
            age.alias("age_days"),
            (age >= retention.RETENTION_DAYS).alias("expired"),
        )
        .join(
            _null_safe_full_join(before, count_rows_per_file("rows_after"), "file_id"),
            "file_id",
            "left",
        )
        .fillna(0, ["rows_before", "rows_after"])
    )


def compact_warehouse_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse table in batches, compact its small files and return daily file counts before and after."""
    table = load.warehouse_table(spark, Lake.scratch(spark))
    items = processed_items(spark, data_dir)
    table.replace_all(items.limit(0))
    for batch in range(APPENDED_BATCHES):
        table.append(
            items.filter(
                F.pmod(F.hash(*items.columns), F.lit(APPENDED_BATCHES)) == batch
            )
        )
    before = materialize(
        table.read_with_files()
        .groupBy(DAY)
        .agg(F.count_distinct(FILE).alias("files_before"))
    )
    compact_days(table)
    metrics = F.count_distinct(FILE).alias("files_after"), item_count(), total_value()
    return _null_safe_full_join(
        before, table.read_with_files().groupBy(DAY).agg(*metrics), DAY
    )


def dashboard_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the processed items and return the facts joined to all three dimensions."""
    model = StarModel(spark, Lake.scratch(spark))
    model.build(processed_items(spark, data_dir))
    return model.read()


def _corrected_table(spark: SparkSession, data_dir: str, compact: bool) -> RawTable:
    lake = Lake.scratch(spark)
    raw_table = RawTable(spark, lake)
    raw_table.start(raw_items(spark, data_dir))
    apply_corrections(item_updates(spark, data_dir), lake, compact=compact)
    return raw_table


def _null_safe_full_join(
    before: DataFrame, after: DataFrame, join_key: str
) -> DataFrame:
    """Full outer join two DataFrames that are unique on ``join_key``, treating null keys as equal."""
    unioned = before.unionByName(after, allowMissingColumns=True)
    return unioned.groupBy(join_key).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != join_key)
    )
