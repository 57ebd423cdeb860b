"""Date audits: format profiling, rows dropped by the date check, and any resulting bias."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.dates import day_status, is_day, repair_day
from wastelens.functions.measures import item_count, percent, sum_columns
from wastelens.functions.text import shape
from wastelens.operators import cleaning
from wastelens.operators.ranking import grand_total
from wastelens.schemas import DATE_COLUMNS, DAY
from wastelens.scratch import materialize


def rows_with_bad_dates(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that processing drops or keeps with a null date, with each date's validation status."""
    return raw_df.filter(~cleaning.both_dates_satisfy(is_day)).withColumns(
        {
            "collected_status": day_status(F.col(DAY)),
            "label_status": day_status(F.col("label_date")),
            "outcome": F.when(cleaning.passes_date_check(), "kept_with_null").otherwise(
                "removed"
            ),
        }
    )


def check_disagreements(raw_df: DataFrame) -> DataFrame:
    """Return the rows on which the job's untrimmed date check and the analyst's trimmed check disagree."""
    passes_untrimmed = cleaning.passes_date_check()
    return raw_df.filter(
        passes_untrimmed != cleaning.passes_trimmed_date_check()
    ).select(
        "id",
        *DATE_COLUMNS,
        F.when(passes_untrimmed, "untrimmed").otherwise("trimmed").alias("kept_by"),
    )


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Return the row count, valid row count and an example per date column and pattern, such as ``99/99/9999``.

    Date strings have low cardinality, so they are aggregated first and only distinct values are validated.
    """
    date_strings = raw_df.unpivot([], list(DATE_COLUMNS), "column_name", "text")
    value_counts = date_strings.groupBy("column_name", "text").agg(
        F.count("*").alias("row_count")
    )
    return (
        value_counts.withColumn(
            "valid_rows", F.when(is_day(F.col("text")), F.col("row_count")).otherwise(0)
        )
        .groupBy("column_name", shape(F.col("text")).alias("pattern"))
        .agg(*sum_columns("row_count", "valid_rows"), F.min("text").alias("example"))
    )


def repairable_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows where at least one date is malformed but both can be parsed unambiguously."""
    repaired_df = raw_df.filter(~cleaning.both_dates_satisfy(is_day)).select(
        "id",
        F.col(DAY).alias("collected_text"),
        F.col("label_date").alias("label_text"),
        *(repair_day(F.col(name)).alias(name) for name in DATE_COLUMNS),
    )
    return cleaning.add_days_left(repaired_df.dropna(subset=list(DATE_COLUMNS)))


def bias_by_food_type(raw_df: DataFrame) -> DataFrame:
    """Compute each food type's share of wasted items before and after the date check."""
    counts = materialize(
        cleaning.title_case_categories(raw_df.filter(F.isnotnull("food_type")))
        .groupBy("food_type")
        .agg(
            F.count("*").alias("raw_items"),
            F.count_if(cleaning.passes_date_check()).alias("kept_items"),
        )
    )
    raw_items = F.col("raw_items")
    kept_items = F.col("kept_items")
    return counts.withColumns(
        {
            "removed_percent": percent(raw_items - kept_items, raw_items),
            "raw_percent": percent(raw_items, grand_total(counts, "raw_items")),
            "kept_percent": percent(kept_items, grand_total(counts, "kept_items")),
        }
    )


def find_year_typos(items: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Find collection dates whose year is probably mistyped, and suggest a correction in ``likely_day``.

    These dates pass validation but create spurious partitions and stretch chart axes. A date is flagged when
    the same month and day in another year has at least ``min_ratio`` times as many items.
    """
    daily_counts = items.dropna(subset=[DAY]).groupBy(DAY).agg(item_count())
    window = Window.partitionBy(F.month(DAY), F.dayofmonth(DAY)).orderBy(
        F.desc("items"), F.desc(DAY)
    )
    return daily_counts.withColumns(
        {
            "likely_day": F.first(DAY).over(window),
            "likely_day_items": F.first("items").over(window),
        }
    ).filter(F.col("likely_day_items") >= min_ratio * F.col("items"))
