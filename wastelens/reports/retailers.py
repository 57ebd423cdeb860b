"""Retailer waste reports. Items are always pre-aggregated before being shuffled by retailer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import (
    commonest,
    early_count,
    early_value,
    item_count,
    percent,
    total_value,
)
from wastelens.operators.ranking import top_rows
from wastelens.reports.products import product_ranking_order
from wastelens.schemas import DAY

RETAILER = "retailer_detail"


def top_products(items: DataFrame, limit: int = 3) -> DataFrame:
    """Return each retailer's most wasted products and their share of its items, excluding null product names."""
    counts = (
        items.dropna(subset=[RETAILER, "food_detail"])
        .groupBy(RETAILER, "food_detail")
        .agg(item_count())
    )
    totals = counts.groupBy(RETAILER).agg(F.sum("items").alias("all_items"))
    return (
        top_rows(counts, product_ranking_order(), limit, by=[RETAILER])
        .join(totals, RETAILER)
        .withColumn("percent", percent(F.col("items"), F.col("all_items")))
        .select(RETAILER, "position", "food_detail", "items", "percent")
    )


def scorecards(items: DataFrame) -> DataFrame:
    """Return each retailer's type, visit count, distinct product count, and total and early discard value.

    Grouping sets aggregate each retailer's items by retailer type, by day and by product in one scan. The day
    and product groups provide the distinct counts, and the retailer type groups provide the sums.
    """
    dimensions = ("retailer_type", DAY, "food_detail")
    subtotals = (
        items.filter(F.isnotnull(RETAILER))
        .groupingSets(
            [[RETAILER, dimension] for dimension in dimensions], RETAILER, *dimensions
        )
        .agg(
            item_count(),
            early_count(),
            total_value(),
            early_value(),
            (F.grouping("retailer_type") == 0).alias("by_kind"),
        )
    )

    def sum_type_subtotals(name: str) -> Column:
        return F.sum(F.when(F.col("by_kind"), F.col(name))).alias(name)

    return subtotals.groupBy(RETAILER).agg(
        commonest(F.col("retailer_type"), F.col("items")).alias("retailer_type"),
        sum_type_subtotals("items"),
        F.count(DAY).alias("visit_days"),
        F.count("food_detail").alias("products"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        sum_type_subtotals("early_items"),
        sum_type_subtotals("total_value"),
        sum_type_subtotals("early_value"),
    )


def early_streaks(items: DataFrame, min_visits: int = 3) -> DataFrame:
    """Find each retailer's streaks of consecutive visits with food discarded before its label date.

    Days without a visit do not break a streak. Each window partition has one row per day, regardless of retailer size.
    """
    visits = (
        items.dropna(subset=[RETAILER, DAY]).groupBy(RETAILER, DAY).agg(early_count())
    )
    has_early_items = F.col("early_items") > 0
    streak_id = F.count_if(~has_early_items).over(
        Window.partitionBy(RETAILER).orderBy(DAY)
    )
    return (
        visits.withColumn("streak", streak_id)
        .filter(has_early_items)
        .groupBy(RETAILER, "streak")
        .agg(
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
            F.count("*").alias("visits"),
            F.sum("early_items").alias("early_items"),
        )
        .filter(F.col("visits") >= min_visits)
        .drop("streak")
    )
