"""Query entry points that run the data mining algorithms on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wastelens.mining.families import assign_product_families, top_families
from wastelens.mining.hotspots import find_hotspots
from wastelens.mining.product_sets import find_frequent_itemsets
from wastelens.mining.retailer_names import cluster_names
from wastelens.mining.segments import segment_retailers
from wastelens.mining.topics import extract_note_topics
from wastelens.sources.tables import processed_items, raw_items


def retailer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retailer name with the canonical name of its cluster of spelling variants."""
    return cluster_names(raw_items(spark, data_dir))


def waste_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid cell with at least ten items and the hotspot it belongs to."""
    return find_hotspots(processed_items(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of products that retailers frequently discard together on the same day."""
    return find_frequent_itemsets(processed_items(spark, data_dir))


def retailer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retailers into five segments by their mix of wasted food types."""
    return segment_retailers(processed_items(spark, data_dir))


def product_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product name with its family, which spans brands, flavours and typos."""
    return assign_product_families(processed_items(spark, data_dir))


def most_wasted_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently discarded product families."""
    return top_families(processed_items(spark, data_dir))


def label_explanation_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of the collectors' label notes, with the item count for each."""
    return extract_note_topics(raw_items(spark, data_dir))
