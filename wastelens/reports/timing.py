"""Reports on discard timing relative to the label date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import (
    early_value,
    is_early,
    item_count,
    percent,
    total_value,
)
from wastelens.functions.text import lower_trimmed
from wastelens.operators.ranking import running_totals_in_blocks
from wastelens.operators.reshape import aggregate_per_column, stack_values
from wastelens.schemas import CATEGORY_COLUMNS, DAYS_LEFT

# Maps each timing (collected before, on or after the label date) to the sign of days until expiry.
TIMINGS = {"before": 1, "on": 0, "after": -1}
_DAYS_PER_BLOCK = 4096


def _drop_null_days_left(items: DataFrame) -> DataFrame:
    return items.dropna(subset=[DAYS_LEFT])


def _has_timing(name: str) -> Column:
    return F.signum(DAYS_LEFT) == TIMINGS[name]


def _timing_counts() -> list[Column]:
    return [F.count_if(_has_timing(name)).alias(f"{name}_items") for name in TIMINGS]


def timing_shares(items: DataFrame) -> DataFrame:
    """Return the count, share and total value of items collected before, on and after their label date."""
    timing = F.coalesce(*(F.when(_has_timing(name), name) for name in TIMINGS))
    counts = (
        _drop_null_days_left(items)
        .groupBy(timing.alias("timing"))
        .agg(item_count(), total_value())
    )
    total_items = F.sum("items").over(Window.partitionBy())
    return counts.select(
        "timing",
        "items",
        percent(F.col("items"), total_items).alias("percent"),
        "total_value",
    )


def days_left_histogram(items: DataFrame) -> DataFrame:
    """Return a histogram of days until expiry, with cumulative percentages."""
    days_left = F.col(DAYS_LEFT)
    counts = _drop_null_days_left(items).groupBy(DAYS_LEFT).agg(item_count())
    cumulative_counts = running_totals_in_blocks(
        counts,
        F.floor(days_left / _DAYS_PER_BLOCK),
        [days_left],
        {"so_far": F.col("items")},
    )
    return cumulative_counts.select(
        DAYS_LEFT,
        "items",
        percent(F.col("so_far"), F.col("so_far_total")).alias("cumulative_percent"),
    )


def timing_per_label(items: DataFrame) -> DataFrame:
    """Count items discarded before, on and after the label date, per label type and wording (case-insensitive)."""
    normalized_labels = {
        name: lower_trimmed(F.col(name)) for name in ("label_type", "label_language")
    }
    return (
        _drop_null_days_left(items)
        .withColumns(normalized_labels)
        .groupBy(*normalized_labels)
        .agg(
            item_count(),
            *_timing_counts(),
            F.avg(F.when(is_early(), F.col(DAYS_LEFT))).alias("mean_days_early"),
            early_value(),
        )
    )


def timing_association(
    items: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Measure each categorical column's association with discard timing using Pearson's chi-square and Cramer's V.

    Chi-square is computed as ``n * (sum(count**2 / (row total * column total)) - 1)``. Empty contingency table
    cells contribute zero in this form, so they need not be generated and two aggregations suffice without a join.
    """
    count_columns = [F.col(f"{name}_items") for name in TIMINGS]
    contingency_table = (
        stack_values(_drop_null_days_left(items), columns, keep=[DAYS_LEFT])
        .groupBy("column_name", "value")
        .agg(*_timing_counts())
    )
    row_total = sum(count_columns)
    ratios = (
        F.zeroifnull(F.try_divide(F.sum(count / row_total * count), F.sum(count)))
        for count in count_columns
    )
    column_stats = contingency_table.groupBy("column_name").agg(
        F.sum(row_total).alias("items"),
        F.count("*").alias("categories"),
        sum((F.sum(count) > 0).cast("int") for count in count_columns).alias("timings"),
        F.greatest(sum(ratios) - 1, F.lit(0.0)).alias("phi_square"),
    )

    def build_aggregations(name: str) -> dict[str, Column]:
        matches_column = F.col("column_name") == name
        return {
            stat: F.zeroifnull(F.max(F.when(matches_column, F.col(stat))))
            for stat in column_stats.columns
            if stat != "column_name"
        }

    min_dof = F.least("categories", "timings") - 1
    return aggregate_per_column(
        column_stats, {name: build_aggregations(name) for name in columns}
    ).select(
        "column_name",
        "items",
        "categories",
        "timings",
        F.when(min_dof > 0, F.col("items") * F.col("phi_square")).alias("chi_square"),
        F.when(
            min_dof > 0, F.sqrt(F.least(F.col("phi_square") / min_dof, F.lit(1.0)))
        ).alias("cramers_v"),
    )
