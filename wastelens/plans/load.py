"""Stage three: register the processed folder in the catalog and rebuild the warehouse table from it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wastelens.schemas import RAW_COLUMNS
from wastelens.sources.catalog import DayTable, ExternalTable
from wastelens.sources.lake import DEFAULT_TABLE, Lake

EXTERNAL_SUFFIX = "_external_table"


@dataclass(frozen=True)
class LoadReport:
    """The row count of the warehouse table after a load."""

    loaded_rows: int


def external_table(
    spark: SparkSession, lake: Lake, table: str = DEFAULT_TABLE
) -> ExternalTable:
    """Return the external table over ``processed/<table>``."""
    return ExternalTable(spark, lake, table + EXTERNAL_SUFFIX, lake.processed(table))


def warehouse_table(
    spark: SparkSession, lake: Lake, table: str = DEFAULT_TABLE
) -> DayTable:
    """Return the table that dashboards query, partitioned by collection day."""
    return DayTable(spark, lake, table, lake.warehouse(table))


def load_warehouse(
    spark: SparkSession, lake: Lake, table: str = DEFAULT_TABLE
) -> LoadReport:
    """Fully refresh the warehouse table from the processed folder, which is left unmodified."""
    source = external_table(spark, lake, table)
    source.register()
    return LoadReport(warehouse_table(spark, lake, table).replace_all(source.read()))


def attach_warehouse(
    spark: SparkSession, lake: Lake, table: str = DEFAULT_TABLE
) -> DayTable:
    """Return the loaded warehouse table, registering it in the session's catalog if needed."""
    target = warehouse_table(spark, lake, table)
    target.attach()
    return target


def read_warehouse(
    spark: SparkSession, lake: Lake, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Read the warehouse table in raw column order; the catalog lists the collection day partition column last."""
    df = attach_warehouse(spark, lake, table).read()
    raw_columns = [name for name in RAW_COLUMNS if name in df.columns]
    return df.select(
        *raw_columns, *(name for name in df.columns if name not in raw_columns)
    )
