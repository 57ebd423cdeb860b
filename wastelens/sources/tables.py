"""Readers for the input tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from wastelens import schemas
from wastelens.operators.cleaning import clean_items
from wastelens.sources.sheets import Sheets

TABLE_SCHEMAS = {
    "waste_raw": schemas.RAW_SCHEMA,
    "waste_updates": schemas.UPDATE_SCHEMA,
    "source_files": schemas.FILE_SCHEMA,
    "source_lines": schemas.LINE_SCHEMA,
    "source_archives": schemas.ARCHIVE_SCHEMA,
    "emission_factors": schemas.FACTOR_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw items as recorded by the collectors."""
    return read_table(spark, data_dir, "waste_raw")


def processed_items(
    spark: SparkSession, data_dir: str, keep_id: bool = False
) -> DataFrame:
    """Read and clean the raw items. Set ``keep_id`` for results that reference individual items."""
    columns_to_drop = [
        name for name in schemas.DROPPED_COLUMNS if not (keep_id and name == "id")
    ]
    return clean_items(raw_items(spark, data_dir), columns_to_drop)


def item_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections and withdrawals sent after the raw items were captured."""
    return read_table(spark, data_dir, "waste_updates")


def delivered_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    """Read the file metadata and text lines of the sheets submitted by collectors."""
    return Sheets(
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "source_lines"),
    )
