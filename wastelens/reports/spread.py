"""Distributions of days until expiry and price: exact quartiles per product, approximate percentiles per food type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import price
from wastelens.operators.reshape import stack_values
from wastelens.schemas import DAYS_LEFT, PRICE

PERCENTILES = (5, 25, 50, 75, 95, 99)


def days_left_quartiles(items: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact interpolated quartiles of days until expiry per product.

    Uses a per-product histogram, which has one row per distinct value regardless of the item count.
    """
    histogram = (
        items.dropna(subset=["food_detail", DAYS_LEFT])
        .groupBy("food_detail", DAYS_LEFT)
        .count()
    )
    product_window = Window.partitionBy("food_detail")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(product_window.orderBy(DAYS_LEFT)),
            "items": F.sum("count").over(product_window),
        }
    )

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("so_far") > index, F.col(DAYS_LEFT)))

    def compute_quantile(fraction: float) -> Column:
        index = fraction * (F.col("items") - 1)
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * (index - F.floor(index))

    return cumulative_counts.groupBy("food_detail", "items").agg(
        F.min(DAYS_LEFT).alias("min_days"),
        compute_quantile(0.25).alias("q1_days"),
        compute_quantile(0.5).alias("median_days"),
        compute_quantile(0.75).alias("q3_days"),
        F.max(DAYS_LEFT).alias("max_days"),
    )


def estimated_percentiles(
    items: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate percentiles of price and days until expiry per food type.

    Each estimate is an observed value with a rank error of at most ``value_count / accuracy``.
    """
    measures = items.filter(F.isnotnull("food_type")).select(
        "food_type", price().alias(PRICE), F.col(DAYS_LEFT).cast("double")
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        stack_values(measures, [PRICE, DAYS_LEFT], keep=["food_type"])
        .groupBy("food_type", F.col("column_name").alias("measure"))
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "place"))
        .select("food_type", "measure", "percentile", "value_count", "estimate")
    )
