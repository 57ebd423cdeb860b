"""Product waste reports by item count and value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import item_count, percent, total_value
from wastelens.operators.ranking import grand_total, running_totals, top_rows
from wastelens.schemas import PRICE
from wastelens.scratch import materialize

# Prices outside this range (in dollars) are treated as data entry errors and excluded from losses.
PLAUSIBLE_PRICES = (0.01, 1_000_000)


def product_ranking_order() -> list[Column]:
    """Return the sort order for product rankings: item count descending, with ties broken by name."""
    return [F.desc("items"), F.asc("food_detail")]


def top_products(items: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently discarded products with their item count and total value."""
    counts = (
        items.filter(F.isnotnull("food_detail"))
        .groupBy("food_detail")
        .agg(item_count(), total_value())
    )
    return top_rows(counts, product_ranking_order(), limit).select(
        "position", *counts.columns
    )


def value_pareto(items: DataFrame) -> DataFrame:
    """Rank products by value lost and flag those needed to reach 80% of the total loss.

    Values are summed as integer cents so that the ranking does not depend on floating-point summation order.
    """
    losses = (
        items.filter(
            F.isnotnull("food_detail") & F.col(PRICE).between(*PLAUSIBLE_PRICES)
        )
        .groupBy("food_detail")
        .agg(F.sum(F.floor(F.col(PRICE) * 100 + 0.5)).alias("cents"))
    )
    ranked = running_totals(
        losses,
        [F.desc("cents"), F.asc("food_detail")],
        {"position": F.lit(1), "lost": F.col("cents")},
    )
    return ranked.select(
        "food_detail",
        "cents",
        "position",
        percent(F.col("lost"), F.col("lost_total")).alias("cumulative_percent"),
        ((F.col("lost") - F.col("cents")) * 100 < F.col("lost_total") * 80).alias(
            "in_top_80"
        ),
    )


def frequent_products(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products that account for at least ``min_share`` of the items with a product name.

    The first pass finds heavy-hitter candidates using ``1 / min_share`` counters, with no false negatives.
    The second pass counts each candidate and treats the long tail as a single group.
    """
    product_names = items.select("food_detail").dropna()
    candidates = product_names.freqItems(["food_detail"], min_share).first()[0]
    group_key = F.when(F.col("food_detail").isin(candidates), F.col("food_detail"))
    counts = materialize(
        product_names.groupBy(group_key.alias("food_detail")).agg(
            F.count("*").alias("approx_items")
        )
    )
    return counts.withColumn("total_items", grand_total(counts, "approx_items")).filter(
        F.isnotnull("food_detail")
        & (F.col("approx_items") / F.col("total_items") >= min_share)
    )
