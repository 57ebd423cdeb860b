"""Dashboard report queries that run against a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wastelens.plans.load import read_warehouse
from wastelens.plans.sandbox import warehouse_lake
from wastelens.reports import (
    emissions,
    headlines,
    places,
    products,
    retailers,
    spread,
    timing,
    trends,
)
from wastelens.sources.lake import Lake, write_and_read_back
from wastelens.sources.tables import processed_items, read_table


def dashboard_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's headline metrics from a freshly loaded warehouse table."""
    return headlines.findings(read_warehouse(spark, warehouse_lake(spark, data_dir)))


def waste_share_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food type's share of waste."""
    return headlines.food_type_shares(processed_items(spark, data_dir))


def average_waste_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price of a wasted item, overall and per retailer type."""
    return headlines.mean_prices(processed_items(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the totals for every combination of the dashboard's four filters."""
    totals = headlines.filter_totals(processed_items(spark, data_dir))
    return write_and_read_back(totals, Lake.scratch(spark).warehouse("filter_totals"))


def most_wasted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently discarded products."""
    return products.top_products(processed_items(spark, data_dir))


def product_value_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by value lost and flag the top products that account for 80% of the total."""
    return products.value_pareto(processed_items(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of wasted items, using bounded memory."""
    return products.frequent_products(processed_items(spark, data_dir))


def top_products_per_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer's three most frequently discarded products."""
    return retailers.top_products(processed_items(spark, data_dir))


def retailer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, distinct product count and discarded value per retailer."""
    return retailers.scorecards(processed_items(spark, data_dir))


def early_discard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each retailer's streaks of three or more consecutive visits with food discarded before its label date."""
    return retailers.early_streaks(processed_items(spark, data_dir))


def waste_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the food collected before, on and after its label date."""
    return timing.timing_shares(processed_items(spark, data_dir))


def days_until_expiry_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of days until expiry, with cumulative percentages."""
    return timing.days_left_histogram(processed_items(spark, data_dir))


def timing_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items discarded before, on and after the label date, per label type and wording."""
    return timing.timing_per_label(processed_items(spark, data_dir))


def category_timing_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of the label, food and retailer categories with discard timing."""
    return timing.timing_association(processed_items(spark, data_dir))


def days_left_quartiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of days until expiry per product."""
    return spread.days_left_quartiles(processed_items(spark, data_dir))


def approx_quantiles_by_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of price and days until expiry per food type."""
    return spread.estimated_percentiles(processed_items(spark, data_dir))


def warehouse_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2024, 2, 26),
    last_day: dt.date = dt.date(2024, 3, 3),
) -> DataFrame:
    """Return totals per day and food type, pruning warehouse partitions outside the date range."""
    return trends.totals_between(
        read_warehouse(spark, warehouse_lake(spark, data_dir)), first_day, last_day
    )


def daily_waste_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily waste, including days with no items, with a seven-day moving average and a running total."""
    return trends.daily_trend(processed_items(spark, data_dir))


def monthly_food_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food type's monthly share and month-over-month change."""
    return trends.monthly_change(processed_items(spark, data_dir))


def approx_rolling_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct retailers and products over a rolling 28-day window."""
    summaries = trends.daily_summaries(processed_items(spark, data_dir))
    return trends.rolling_distinct(
        write_and_read_back(summaries, Lake.scratch(spark).warehouse("daily_summaries"))
    )


def co2_by_product_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emissions per product and month, with the number of items covered by an emission factor."""
    factors = read_table(spark, data_dir, "emission_factors")
    return emissions.monthly_emissions(processed_items(spark, data_dir), factors)


def waste_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, distinct retailer count and total value per block-sized grid cell."""
    return places.map_cells(processed_items(spark, data_dir))
