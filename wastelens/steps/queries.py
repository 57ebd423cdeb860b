"""Individual steps as queries over a data directory, in pipeline order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.exploration.categories import count_values, profile_categories
from wastelens.exploration.strict import clean_strictly, parse_valid_items
from wastelens.functions.dates import parse_day, to_stripped_string
from wastelens.functions.measures import bar_label, item_count
from wastelens.operators import cleaning
from wastelens.operators.ranking import top_rows, with_percent
from wastelens.operators.reshape import aggregate_per_column, stack_values
from wastelens.plans import load
from wastelens.plans.process import process_raw, read_processed
from wastelens.plans.sandbox import loaded_lake, processed_lake
from wastelens.schemas import (
    DATE_COLUMNS,
    DAY,
    DAYS_LEFT,
    DROPPED_COLUMNS,
    TITLE_CASE_COLUMNS,
)
from wastelens.sources.lake import DEFAULT_TABLE, Lake, write_and_read_back
from wastelens.sources.tables import (
    delivered_sheets,
    processed_items,
    raw_items,
    table_path,
)


def lake_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw Parquet items to a lake's raw zone and read them back."""
    return write_and_read_back(
        raw_items(spark, data_dir), Lake.scratch(spark).raw(DEFAULT_TABLE)
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw items with the schema inferred from their Parquet files."""
    return spark.read.parquet(table_path(data_dir, "waste_raw"))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw items."""
    return raw_items(spark, data_dir).agg(F.count("*").alias("n_rows"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items without the columns dropped during processing."""
    return raw_items(spark, data_dir).drop(*DROPPED_COLUMNS)


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string lengths used for date validation."""
    return raw_items(spark, data_dir).select(
        "id", *(F.length(c).alias(f"{c}_length") for c in DATE_COLUMNS)
    )


def filter_date_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items that pass the date length check."""
    return raw_items(spark, data_dir).filter(cleaning.passes_date_check())


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both raw date strings alongside their leniently parsed dates."""
    parsed_dates = (parse_day(F.col(c)).alias(f"{c}_day") for c in DATE_COLUMNS)
    return raw_items(spark, data_dir).select("id", *DATE_COLUMNS, *parsed_dates)


def replace_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the date strings of validated items with parsed dates."""
    return cleaning.parse_dates(filter_date_length(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case the three categorical columns that are normalized during processing."""
    return cleaning.title_case_categories(
        raw_items(spark, data_dir).select("id", *TITLE_CASE_COLUMNS)
    )


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the days-until-expiry column to the validated, parsed items."""
    return cleaning.add_days_left(replace_column(spark, data_dir))


def days_until_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processed item's collection date, label date and days until expiry."""
    return processed_items(spark, data_dir, keep_id=True).select(
        "id", *DATE_COLUMNS, DAYS_LEFT
    )


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed items with all columns, including IDs and notes, and read them back."""
    lake = Lake.scratch(spark)
    process_raw(spark, table_path(data_dir, "waste_raw"), lake, drop=())
    return read_processed(spark, lake)


def table_full_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the external table over the processed data and read all rows and columns."""
    table = load.external_table(spark, processed_lake(spark, data_dir))
    table.register()
    return table.read()


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred data type and non-null count of each column in the external table."""
    df = table_full_projection(spark, data_dir)
    metrics = {
        name: {"data_type": F.lit(dtype), "filled_rows": F.count(name)}
        for name, dtype in df.dtypes
    }
    return aggregate_per_column(df, metrics)


def partitioned_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse table and count the items per partition."""
    return (
        load.read_warehouse(spark, loaded_lake(spark, data_dir))
        .groupBy(DAY)
        .agg(item_count())
    )


def select_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the unparsed label date of every raw item."""
    return raw_items(spark, data_dir).select("label_date")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw collection date strings, including null."""
    return raw_items(spark, data_dir).select(DAY).distinct()


def cast_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast date-typed columns to the strings evaluated by the profiling date check."""
    processed_df = processed_items(spark, data_dir, keep_id=True)
    return processed_df.select(
        "id", *(to_stripped_string(F.col(c)).alias(c) for c in DATE_COLUMNS)
    )


def string_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from both date strings, as the profiling date check does."""
    return raw_items(spark, data_dir).select(
        "id", *(to_stripped_string(F.col(c)).alias(c) for c in DATE_COLUMNS)
    )


def filter_trimmed_date_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw items that pass the profiling date check, unchanged and without helper columns."""
    return raw_items(spark, data_dir).filter(cleaning.passes_trimmed_date_check())


def parse_timestamp_strict(
    spark: SparkSession, data_dir: str, set_aside: bool = True
) -> DataFrame:
    """Strictly parse both date columns into midnight timestamps.

    Rows with an invalid calendar date are quarantined, or fail the job if ``set_aside`` is False.
    """
    quarantine_path = (
        Lake.scratch(spark).quarantine(DEFAULT_TABLE, "not_a_day")
        if set_aside
        else None
    )
    return clean_strictly(raw_items(spark, data_dir), quarantine_path).select(
        "id", *DATE_COLUMNS
    )


def filter_null_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items included in the food type profile, excluding null food types."""
    return stack_values(
        parse_valid_items(raw_items(spark, data_dir)), ["food_type"], keep=["id"]
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null item IDs per retailer type, in descending order."""
    return _value_counts(spark, data_dir, "retailer_type", "id_count").orderBy(
        F.desc("id_count"), "retailer_type"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label wording, in descending order."""
    return _value_counts(spark, data_dir, "label_language").orderBy(
        F.desc("row_count"), "label_language"
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw product name, in descending order."""
    return _value_counts(spark, data_dir, "food_detail").orderBy(
        F.desc("row_count"), "food_detail"
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten retailers by row count."""
    order_by = [F.desc("row_count"), F.asc("retailer_detail")]
    return top_rows(
        _value_counts(spark, data_dir, "retailer_detail"), order_by, limit=10
    )


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label type's percentage of the rows with a non-null label type."""
    return with_percent(_value_counts(spark, data_dir, "label_type"), "row_count")


def count_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the bar chart caption for each label type."""
    caption = bar_label(F.col("row_count"), F.col("percent"))
    return percent_of_total(spark, data_dir).select(
        "label_type", caption.alias("bar_label")
    )


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table for the food type bar chart."""
    return profile_categories(
        parse_valid_items(raw_items(spark, data_dir)), ["food_type"]
    ).drop("column_name")


def distinct_value_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct retailer names in alphabetical order for manual review."""
    return (
        parse_valid_items(raw_items(spark, data_dir))
        .select("retailer_detail")
        .distinct()
        .orderBy("retailer_detail")
    )


def _value_counts(
    spark: SparkSession, data_dir: str, column: str, count_column: str = "row_count"
) -> DataFrame:
    counts_df = count_values(parse_valid_items(raw_items(spark, data_dir)), [column])
    return counts_df.select(F.col("value").alias(column), count_column)
