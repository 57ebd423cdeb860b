"""Frequent itemsets of products discarded together. A basket ("haul") is one retailer's waste on one day."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.operators.lookup import lookup_join
from wastelens.operators.reshape import local_table
from wastelens.schemas import DAY
from wastelens.scratch import materialize
from wastelens.session import shuffle_partitions

_BASKET_KEY = ("retailer_detail", DAY)
_RESULT_SCHEMA = "products array<string>, hauls bigint, support double, lift double"


def find_frequent_itemsets(
    items: DataFrame, min_hauls: int = 5, inverse_min_support: int = 200
) -> DataFrame:
    """Return the itemsets of two or more products that meet both frequency thresholds.

    An itemset needs at least ``min_hauls`` baskets and a support of at least ``1 / inverse_min_support``.
    ``lift`` is its support divided by the support expected if its products were independent. An infrequent
    product cannot be in a frequent itemset, so the long tail is filtered out before baskets are collected into
    arrays. This bounds even the largest retailer's array by the number of frequent products.
    """
    num_partitions = shuffle_partitions(items.sparkSession)
    basket_items = materialize(
        items.select(*_BASKET_KEY, "food_detail").dropna().distinct()
    )
    total_baskets = basket_items.select(*_BASKET_KEY).distinct().count()
    min_count = max(min_hauls, math.ceil(total_baskets / inverse_min_support))
    frequent_products = (
        basket_items.groupBy("food_detail").count().filter(F.col("count") >= min_count)
    )
    # Embed each product's support in the item struct so that computing lift needs no extra join.
    product = F.struct("food_detail", (F.col("count") / total_baskets).alias("support"))
    baskets = materialize(
        lookup_join(basket_items, frequent_products, ["food_detail"], "inner")
        .repartition(num_partitions, *_BASKET_KEY)
        .groupBy(*_BASKET_KEY)
        .agg(F.collect_list(product).alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    multi_item_basket_count = baskets.count()
    if multi_item_basket_count < min_count:
        return local_table(items.sparkSession, [], _RESULT_SCHEMA)
    # FP-growth converts minSupport to a count by rounding up; subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / multi_item_basket_count,
        numPartitions=num_partitions,
    )
    support = F.col("freq") / total_baskets
    expected_support = F.aggregate("items.support", F.lit(1.0), lambda acc, x: acc * x)
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter(F.size("items") > 1)
        .select(
            F.sort_array("items.food_detail").alias("products"),
            F.col("freq").alias("hauls"),
            support.alias("support"),
            (support / expected_support).alias("lift"),
        )
    )
