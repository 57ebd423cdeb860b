"""Value counts for categorical columns. All columns are profiled in a single scan, and nulls are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import bar_label, percent
from wastelens.operators.ranking import running_totals
from wastelens.operators.reshape import aggregate_per_column, stack_values
from wastelens.schemas import PROFILED_COLUMNS


def count_values(df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Count rows and non-null ids for each ``column_name`` and ``value``."""
    return (
        stack_values(df, columns, keep=["id"])
        .groupBy("column_name", "value")
        .agg(F.count("id").alias("id_count"), F.count("*").alias("row_count"))
    )


def profile_categories(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return bar chart data for each column: value counts, percentage, label and rank by descending count."""
    ranked_df = running_totals(
        count_values(df, columns),
        order=[F.desc("row_count"), F.asc("value")],
        amounts={"position": F.lit(1), "rows": F.col("row_count")},
        by=["column_name"],
    )
    percentage = percent(F.col("row_count"), F.col("rows_total"))
    return ranked_df.select(
        "column_name",
        "value",
        "id_count",
        "row_count",
        percentage.alias("percent"),
        bar_label(F.col("row_count"), percentage).alias("bar_label"),
        "position",
    )


def count_distinct_values(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return the exact distinct count of each column, or 0 for an all-null column."""
    return aggregate_per_column(
        stack_values(df, columns).distinct(),
        {
            name: {"categories": F.count_if(F.col("column_name") == name)}
            for name in columns
        },
    )
