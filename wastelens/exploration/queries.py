"""Exploratory queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wastelens.exploration import categories, overview
from wastelens.exploration.strict import clean_strictly, parse_valid_items
from wastelens.sources.lake import DEFAULT_TABLE, Lake
from wastelens.sources.tables import raw_items, table_path


def explore_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw items with both dates strictly parsed, quarantining rows with an invalid calendar date."""
    quarantine_path = Lake.scratch(spark).quarantine(DEFAULT_TABLE, "not_a_day")
    return clean_strictly(raw_items(spark, data_dir), quarantine_path)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows in a deterministic order."""
    return overview.get_first_rows(raw_items(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts before and after each cleaning step."""
    return overview.get_shapes_by_stage(raw_items(spark, data_dir))


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column names and types as stored and after strict date parsing."""
    raw_df = spark.read.parquet(table_path(data_dir, "waste_raw"))
    return overview.list_column_types(
        spark, {"raw": raw_df.schema, "explored": parse_valid_items(raw_df).schema}
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return overview.estimate_cardinalities(raw_items(spark, data_dir))


def distinct_label_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw label date strings, including null."""
    return raw_items(spark, data_dir).select("label_date").distinct()


def distinct_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct retailer names after strict cleaning, including null."""
    return (
        parse_valid_items(raw_items(spark, data_dir))
        .select("retailer_detail")
        .distinct()
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count for each of the seven categorical columns."""
    return categories.count_distinct_values(
        parse_valid_items(raw_items(spark, data_dir))
    )


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, percentage, bar label and rank for every value in the seven categorical columns."""
    return categories.profile_categories(parse_valid_items(raw_items(spark, data_dir)))
