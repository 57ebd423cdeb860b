"""Transform raw items into processed items. Each step is row-wise and supports both batch and streaming input."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.dates import (
    has_day_length,
    is_day,
    parse_day,
    to_stripped_string,
)
from wastelens.schemas import (
    DATE_COLUMNS,
    DAY,
    DAYS_LEFT,
    DROPPED_COLUMNS,
    TITLE_CASE_COLUMNS,
)


def both_dates_satisfy(predicate: Callable[[Column], Column]) -> Column:
    """Return whether the collection date and the label date both satisfy ``predicate``."""
    collected_passes, label_passes = (predicate(F.col(name)) for name in DATE_COLUMNS)
    return collected_passes & label_passes


def passes_date_check() -> Column:
    """Return the daily job's check: both date strings have ten characters, including whitespace."""
    return both_dates_satisfy(has_day_length)


def passes_trimmed_date_check() -> Column:
    """Return the analyst's check: both date strings have ten characters after trimming whitespace."""
    return both_dates_satisfy(lambda value: has_day_length(to_stripped_string(value)))


def parse_dates(rows: DataFrame) -> DataFrame:
    """Parse both date columns. Invalid dates become null and their rows are kept."""
    return rows.withColumns(
        {name: parse_day(F.col(name).cast("string")) for name in DATE_COLUMNS}
    )


def title_case_categories(rows: DataFrame) -> DataFrame:
    """Title-case the retailer type, food type and product name. Only spaces count as word boundaries."""
    return rows.withColumns(
        {name: F.initcap(name) for name in TITLE_CASE_COLUMNS if name in rows.columns}
    )


def add_days_left(rows: DataFrame) -> DataFrame:
    """Add the number of days from collection to label date, which is positive for items discarded early."""
    return rows.withColumn(DAYS_LEFT, F.datediff("label_date", DAY))


def clean_items(raw: DataFrame, drop: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """Keep the rows that pass the date check and convert them to the processed schema.

    Columns in ``drop`` that do not exist are ignored. Duplicate rows are kept because they are separate items.
    """
    return (
        raw.filter(passes_date_check())
        .transform(parse_dates)
        .transform(title_case_categories)
        .transform(add_days_left)
        .drop(*drop)
    )


def date_check_counts() -> list[Column]:
    """Return aggregates that count all raw rows by date check outcome.

    A row that fails on both dates is attributed to the collection date.
    """
    collected_passes = has_day_length(F.col(DAY))
    both_pass = passes_date_check()
    both_parseable = both_dates_satisfy(lambda value: is_day(value.cast("string")))
    return [
        F.count("*").alias("input_rows"),
        F.count_if(~collected_passes).alias("removed_by_date_collected"),
        F.count_if(collected_passes & ~both_pass).alias("removed_by_label_date"),
        F.count_if(~both_pass).alias("removed_rows"),
        F.count_if(both_pass).alias("kept_rows"),
        F.count_if(both_pass & ~both_parseable).alias("kept_with_null_date"),
    ]
