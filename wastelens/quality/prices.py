"""Detect price outliers that are likely data entry errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import price
from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import running_totals
from wastelens.schemas import PRICE


def median_prices(priced_items: DataFrame, min_items: int) -> DataFrame:
    """Return the exact lower median price of each product with at least ``min_items`` priced items.

    Uses cumulative counts over distinct prices, so no task has to hold all of a product's items.
    """
    price_counts = priced_items.groupBy("food_detail", PRICE).count()
    cumulative_counts = running_totals(
        price_counts, [F.col(PRICE)], {"place": F.col("count")}, by=["food_detail"]
    )
    median_rank = F.ceil(F.col("place_total") / 2)
    return cumulative_counts.filter(
        (F.col("place_total") >= min_items)
        & median_rank.between(F.col("place") - F.col("count") + 1, F.col("place"))
    ).select("food_detail", F.col(PRICE).alias("median_value"))


def price_outliers(
    items: DataFrame, factor: float = 10, min_items: int = 5
) -> DataFrame:
    """Return processed items whose price is non-positive or over ``factor`` times above or below the product median."""
    priced_items = items.filter(
        F.isnotnull("food_detail") & price().isNotNull()
    ).select("id", "food_detail", PRICE)
    item_price = F.col(PRICE)
    median_price = F.col("median_value")
    reason = (
        F.when(item_price <= 0, "not_positive")
        .when(item_price > factor * median_price, "too_high")
        .when(factor * item_price < median_price, "too_low")
    )
    return (
        lookup_join(
            priced_items,
            median_prices(priced_items, min_items),
            ["food_detail"],
            "inner",
        )
        .select("id", "food_detail", PRICE, "median_value", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
