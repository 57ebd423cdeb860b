"""Incremental dashboard aggregates over raw items. The cost of a batch scales with the rows it changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wastelens.functions.measures import early_count, item_count, total_value
from wastelens.operators.cleaning import clean_items
from wastelens.operators.ranking import top_rows
from wastelens.reports.products import product_ranking_order
from wastelens.schemas import DAY
from wastelens.sources.lake import Lake
from wastelens.sources.versions import ChangeLog, VersionedTable
from wastelens.streaming.runner import make_latest_totals_selector, publish, start

_PRODUCT_KEY_COLUMNS = ("food_type", "food_detail")


def daily_totals_table(spark: SparkSession, lake: Lake) -> ChangeLog:
    """Return the table of item counts, early item counts and total value per collection day and food type."""
    schema = f"{DAY} date, food_type string, items bigint, early_items bigint, total_value double"
    return ChangeLog(
        spark,
        lake.warehouse("daily_totals"),
        schema,
        make_latest_totals_selector("items", by=[DAY, "food_type"]),
    )


def keep_daily_totals(
    raw: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep ``daily_totals_table`` up to date. Late-arriving items always count toward their collection day."""
    spark = raw.sparkSession
    dated_items = clean_items(raw).dropna(subset=[DAY])
    totals = dated_items.groupBy(DAY, "food_type").agg(
        item_count(), early_count(), total_value()
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        partial(publish, daily_totals_table(spark, lake))
    )
    return start(spark, writer, lake.state("daily_totals", "counting"), every)


def top_products_table(spark: SparkSession, lake: Lake) -> VersionedTable:
    """Return the table of the most wasted products per food type."""
    schema = "food_type string, position int, food_detail string, items bigint"
    return VersionedTable(spark, lake.warehouse("top_products"), schema)


def keep_top_products(
    raw: DataFrame, lake: Lake, every: str | None = None, limit: int = 5
) -> StreamingQuery:
    """Keep ``top_products_table`` up to date, with exact counts.

    The state store holds a count for every product. Counts only increase, so a product can enter the top N only
    in a batch that changes its count. Each batch therefore ranks just those products and the previous top N.
    """
    spark = raw.sparkSession
    table = top_products_table(spark, lake)

    def update_rankings(batch_counts: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            batch_counts = batch_counts.unionByName(
                table.read(batch_id - 1).drop("position")
            )
        candidates = batch_counts.groupBy(*_PRODUCT_KEY_COLUMNS).agg(
            F.max("items").alias("items")
        )
        publish(
            table,
            top_rows(candidates, product_ranking_order(), limit, by=["food_type"]),
            batch_id,
        )

    counts = (
        clean_items(raw)
        .dropna(subset=list(_PRODUCT_KEY_COLUMNS))
        .groupBy(*_PRODUCT_KEY_COLUMNS)
        .agg(item_count())
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(update_rankings)
    return start(spark, writer, lake.state("top_products", "counting"), every)
