"""Segment retailers by their mix of wasted food types."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import item_count
from wastelens.operators.training import with_clusters
from wastelens.schemas import FOOD_KINDS

SHARE_COLUMNS = (
    "perishable_share",
    "ready_to_eat_share",
    "packaged_share",
    "shelf_stable_share",
)


def compute_food_type_shares(items: DataFrame, min_items: int) -> DataFrame:
    """Return each retailer's shares of the four food types, requiring ``min_items`` for a meaningful sample."""
    shares = (
        (F.count_if(F.col("food_type") == food_type) / F.count("*")).alias(name)
        for food_type, name in zip(FOOD_KINDS, SHARE_COLUMNS, strict=True)
    )
    return (
        items.filter(
            F.isnotnull("retailer_detail") & F.col("food_type").isin(*FOOD_KINDS)
        )
        .groupBy("retailer_detail")
        .agg(item_count(), *shares)
        .filter(F.col("items") >= min_items)
    )


def segment_retailers(
    items: DataFrame, num_segments: int = 5, min_items: int = 20, seed: int = 0
) -> DataFrame:
    """Return each retailer's food type shares and k-means ``segment``. Retailers are not weighted by size."""
    shares = compute_food_type_shares(items, min_items).withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    clustered = with_clusters(shares, ["retailer_detail"], num_segments, seed)
    return clustered.drop("features").withColumnRenamed("cluster", "segment")
