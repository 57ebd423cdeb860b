"""Greenhouse gas emissions attributable to wasted food."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.dates import month_start
from wastelens.functions.measures import (
    finite,
    item_count,
    price,
    sum_columns,
    total_value,
)
from wastelens.functions.text import lower_trimmed
from wastelens.schemas import DAY


def factor_revisions(factors: DataFrame) -> DataFrame:
    """Return the most recently entered valid ``factor`` for each ``product`` and ``valid_from``."""
    return (
        factors.select(
            "factor_id",
            lower_trimmed(F.col("product")).alias("product"),
            "valid_from",
            finite(F.col("kg_co2e_per_dollar")).alias("factor"),
        )
        .dropna()
        .groupBy("product", "valid_from")
        .agg(F.max_by("factor", "factor_id").alias("factor"))
    )


def monthly_emissions(items: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute kilograms of CO2 equivalent per month and product, using the factor effective on each collection date.

    ``covered_items`` counts items with both a factor and a price. To avoid a range join, daily totals are
    unioned with the factor revisions and the latest factor is forward-filled within each product.
    """
    daily_totals = (
        items.dropna(subset=[DAY, "food_detail"])
        .groupBy(lower_trimmed(F.col("food_detail")).alias("product"), DAY)
        .agg(item_count(), F.count(price()).alias("priced_items"), total_value())
    )
    revisions = factor_revisions(factors).withColumnRenamed("valid_from", DAY)
    # Revision rows have a null item count, so they sort first and apply to items collected on their effective date.
    fill_window = Window.partitionBy("product").orderBy(DAY, F.asc_nulls_first("items"))
    return (
        daily_totals.unionByName(revisions, allowMissingColumns=True)
        .withColumn("factor", F.last("factor", ignorenulls=True).over(fill_window))
        .filter(F.isnotnull("items"))
        .groupBy(month_start(F.col(DAY)).alias("month_start"), "product")
        .agg(
            *sum_columns("items"),
            F.sum(
                F.when(F.isnotnull("factor"), F.col("priced_items")).otherwise(0)
            ).alias("covered_items"),
            F.sum(F.col("total_value") * F.col("factor")).alias("kg_co2e"),
        )
    )
