"""Scratch lakes populated from a data directory, for queries that need persisted tables."""

from pyspark.sql import SparkSession

from wastelens.plans.load import load_warehouse, warehouse_table
from wastelens.plans.process import process_raw
from wastelens.sources.lake import Lake
from wastelens.sources.tables import processed_items, table_path


def processed_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the cleaned raw items in its processed directory."""
    lake = Lake.scratch(spark)
    process_raw(spark, table_path(data_dir, "waste_raw"), lake)
    return lake


def loaded_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the processed items, the external table and the warehouse table."""
    lake = processed_lake(spark, data_dir)
    load_warehouse(spark, lake)
    return lake


def warehouse_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with only the warehouse table, to avoid writing the items twice."""
    lake = Lake.scratch(spark)
    warehouse_table(spark, lake).replace_all(processed_items(spark, data_dir))
    return lake
