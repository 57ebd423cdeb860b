"""Headline dashboard metrics and pre-aggregated totals for the dashboard filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.dates import month_start
from wastelens.functions.measures import (
    commonest,
    early_count,
    item_count,
    percent,
    price,
    sum_columns,
    total_value,
)
from wastelens.operators.cube import cube_with_distinct
from wastelens.operators.ranking import with_percent
from wastelens.schemas import DAY, DAYS_LEFT

FILTERS = ("month_start", "retailer_type", "food_type", "label_type")


def findings(items: DataFrame) -> DataFrame:
    """Return one row with the most wasted product, mean price, and timing and perishable shares, using one scan."""
    product_totals = items.groupBy("food_detail").agg(
        item_count(),
        total_value(),
        early_count(),
        F.count(price()).alias("priced"),
        F.count(DAYS_LEFT).alias("timed"),
        F.count_if(F.col(DAYS_LEFT) == 0).alias("on_day"),
        F.count("food_type").alias("typed"),
        F.count_if(F.col("food_type") == "Perishable").alias("perishable"),
    )
    return product_totals.agg(
        F.zeroifnull(F.sum("items")).alias("items"),
        commonest(F.col("food_detail"), F.col("items")).alias("top_product"),
        F.max(F.when(F.isnotnull("food_detail"), F.col("items"))).alias(
            "top_product_items"
        ),
        F.try_divide(F.sum("total_value"), F.sum("priced")).alias("mean_value"),
        percent(F.sum("on_day"), F.sum("timed")).alias("on_day_percent"),
        percent(F.sum("early_items"), F.sum("timed")).alias("early_percent"),
        percent(F.sum("perishable"), F.sum("typed")).alias("perishable_percent"),
    )


def food_type_shares(items: DataFrame) -> DataFrame:
    """Return the item count, share of items and total value per food type, excluding null food types."""
    counts = (
        items.filter(F.isnotnull("food_type"))
        .groupBy("food_type")
        .agg(item_count(), total_value())
    )
    return with_percent(counts, "items").select(
        "food_type", "items", "percent", "total_value"
    )


def mean_prices(items: DataFrame) -> DataFrame:
    """Return the mean item price overall and per retailer type, with ``scope`` set to ``all`` or ``retailer_type``."""
    metric_columns = ("items", "priced_items", "total_value")
    type_totals = items.groupBy("retailer_type").agg(
        item_count(), F.count(price()).alias("priced_items"), total_value()
    )
    # A rollup would return no grand total row for empty input. Both branches share one scan and shuffle.
    overall_totals = type_totals.agg(
        F.lit("all").alias("scope"), *sum_columns(*metric_columns)
    ).fillna(0)
    return (
        type_totals.withColumn("scope", F.lit("retailer_type"))
        .unionByName(overall_totals, allowMissingColumns=True)
        .withColumn("mean_value", F.try_divide("total_value", "priced_items"))
        .select("scope", "retailer_type", "items", "priced_items", "mean_value")
    )


def filter_totals(items: DataFrame) -> DataFrame:
    """Build a cube of totals over month, retailer type, food type and label type.

    ``unfiltered`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, respectively), which distinguishes
    subtotals from null values in the data. ``retailers`` is an exact distinct count.
    """
    retailer_totals = (
        items.withColumn("month_start", month_start(F.col(DAY)))
        .groupBy(*FILTERS, "retailer_detail")
        .agg(item_count(), early_count(), total_value())
    )
    return (
        cube_with_distinct(retailer_totals, FILTERS, "retailer_detail")
        .withColumnsRenamed({"grouping_id": "unfiltered", "members": "retailers"})
        .select(
            "unfiltered", *FILTERS, "items", "early_items", "retailers", "total_value"
        )
    )
