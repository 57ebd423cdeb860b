"""Waste trends over time. Items are aggregated by day or month first, so later steps scale with the date range."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.dates import month_start
from wastelens.functions.measures import item_count, percent, sum_columns, total_value
from wastelens.functions.sketches import estimate_distinct_count, distinct_sketch
from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import running_totals_in_blocks
from wastelens.schemas import DAY
from wastelens.scratch import materialize

DAYS_PER_WEEK = 7


def _drop_undated(items: DataFrame) -> DataFrame:
    return items.dropna(subset=[DAY])


def _explode_following_days(num_days: int) -> Column:
    """Explode each row into ``num_days`` consecutive dates, starting at its collection date."""
    return F.explode(F.sequence(F.col(DAY), F.date_add(DAY, num_days - 1)))


def totals_between(
    items: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Aggregate item count and total value by day and food type over an inclusive date range.

    On the warehouse table, the date filter prunes partitions.
    """
    filtered_df = items.filter(F.col(DAY).between(start_date, end_date))
    return filtered_df.groupBy(DAY, "food_type").agg(item_count(), total_value())


def daily_trend(items: DataFrame) -> DataFrame:
    """Return a gap-filled daily series of item count, total value, 7-day moving average and running total.

    A single mistyped year can extend the date range by centuries, so the date spine and running total are
    computed per year.
    """
    daily_df = materialize(
        _drop_undated(items).groupBy(DAY).agg(item_count(), total_value())
    )
    exploded_df = daily_df.select(
        _explode_following_days(DAYS_PER_WEEK).alias(DAY),
        F.col("items").alias("week_items"),
    )
    metrics_df = (
        daily_df.unionByName(exploded_df, allowMissingColumns=True)
        .groupBy(DAY)
        .agg(*sum_columns("items", "total_value", "week_items"))
    )
    filled_df = (
        _date_spine(daily_df)
        .join(metrics_df, DAY, "left")
        .fillna(0, ["items", "week_items"])
    )
    cumulative_df = running_totals_in_blocks(
        filled_df, F.year(DAY), [F.col(DAY)], {"running_items": F.col("items")}
    )
    days_in_window = F.least(F.datediff(DAY, "first_day") + 1, F.lit(DAYS_PER_WEEK))
    return cumulative_df.select(
        DAY,
        "items",
        "total_value",
        (F.col("week_items") / days_in_window).alias("mean_items_7d"),
        "running_items",
    )


def _date_spine(daily_df: DataFrame) -> DataFrame:
    """Return one row per date in the date range of ``daily_df``, with the earliest date as ``first_day``."""
    bounds_df = daily_df.agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day")
    )
    years_df = bounds_df.withColumn(
        "year", F.explode(F.sequence(F.year("first_day"), F.year("last_day")))
    )
    start = F.greatest("first_day", F.make_date("year", F.lit(1), F.lit(1)))
    end = F.least("last_day", F.make_date("year", F.lit(12), F.lit(31)))
    epoch_days_df = years_df.select(
        "first_day",
        F.explode(F.sequence(F.unix_date(start), F.unix_date(end))).alias(DAY),
    )
    return epoch_days_df.withColumn(DAY, F.date_from_unix_date(DAY))


def monthly_change(items: DataFrame) -> DataFrame:
    """Return each food type's share of monthly items and its change in count from the previous calendar month."""
    counts_df = materialize(
        items.dropna(subset=[DAY, "food_type"])
        .groupBy(month_start(F.col(DAY)).alias("month_start"), "food_type")
        .agg(item_count())
    )
    monthly_totals_df = counts_df.groupBy("month_start").agg(
        F.sum("items").alias("month_items")
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_month_window = (
        Window.partitionBy("food_type").orderBy(month_index).rangeBetween(-1, -1)
    )
    previous_items = F.col("previous_items")
    return (
        lookup_join(counts_df, monthly_totals_df, ["month_start"])
        .withColumn(
            "previous_items", F.zeroifnull(F.sum("items").over(previous_month_window))
        )
        .select(
            *counts_df.columns,
            percent(F.col("items"), F.col("month_items")).alias("percent"),
            previous_items,
            percent(F.col("items") - previous_items, previous_items).alias(
                "change_percent"
            ),
        )
    )


def daily_summaries(items: DataFrame) -> DataFrame:
    """Build a compact daily rollup for storage, with the item count and HLL sketches of retailers and products."""
    return (
        _drop_undated(items)
        .groupBy(DAY)
        .agg(
            item_count(),
            distinct_sketch(F.col("retailer_detail")).alias("retailers"),
            distinct_sketch(F.col("food_detail")).alias("products"),
        )
    )


def rolling_distinct(summaries_df: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute trailing-window item counts and approximate distinct retailers and products from daily summaries."""
    return (
        summaries_df.withColumn("span_end", _explode_following_days(window_days))
        .join(
            summaries_df.select(F.col(DAY).alias("span_end")), "span_end", "left_semi"
        )
        .groupBy(F.col("span_end").alias(DAY))
        .agg(
            *sum_columns("items"),
            estimate_distinct_count(F.hll_union_agg("retailers")).alias(
                "approx_retailers"
            ),
            estimate_distinct_count(F.hll_union_agg("products")).alias(
                "approx_products"
            ),
        )
    )
