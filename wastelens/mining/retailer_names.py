"""Resolve misspelled retailer names to one canonical name per retailer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import commonest
from wastelens.functions.text import fold
from wastelens.operators.components import with_components
from wastelens.operators.lookup import lookup_join
from wastelens.operators.typos import typo_edges
from wastelens.scratch import materialize


def cluster_names(raw: DataFrame, min_length: int = 8) -> DataFrame:
    """Cluster normalized retailer names that are transitively linked by single typos.

    Each cluster is labelled with its most frequent name. Names shorter than ``min_length`` remain singletons,
    because distinct short names can differ by just one letter.
    """
    spellings = raw.groupBy("retailer_detail").count()
    counts = spellings.groupBy(fold(F.col("retailer_detail")).alias("folded_name")).agg(
        F.sum("count").alias("row_count")
    )
    # The ids are non-deterministic, so materialize them before they are referenced.
    names = materialize(counts.withColumn("node", F.monotonically_increasing_id()))
    names = names.filter(F.col("folded_name") != "")
    edges = typo_edges(
        names.filter(F.length("folded_name") >= min_length), "folded_name"
    )
    members = with_components(names, edges)
    clusters = members.groupBy("component").agg(
        commonest(F.col("folded_name"), F.col("row_count")).alias("cluster_name"),
        F.count("*").alias("cluster_names"),
        F.sum("row_count").alias("cluster_rows"),
    )
    return lookup_join(members, clusters, ["component"]).drop("node", "component")
