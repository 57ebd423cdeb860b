"""Tests for tiled pairwise comparison."""

import numpy as np
from pyspark.sql import functions as F

from tests.support import collect_sorted_values, get_physical_plan
from wastelens.llm.linking import make_block_id, compare_block_pairs


def test_skewed_group_is_evenly_partitioned_in_one_shuffle_without_materializing_pairs(
    spark,
):
    def to_block_id(block_index):
        return make_block_id(F.lit(7), block_index)

    nodes_df = spark.range(300).selectExpr("id AS node", "2L AS copies")
    block_pairs_df = (
        spark.range(9)
        .selectExpr("id DIV 3 AS first", "id % 3 AS second")
        .filter("first <= second")
    )
    result = compare_block_pairs(
        nodes_df.withColumn("block", to_block_id(F.col("node") % 3)),
        block_pairs_df.select(
            to_block_id(F.col("first")).alias("left"),
            to_block_id(F.col("second")).alias("right"),
        ),
        lambda left, right: np.ones((len(left), len(right)), bool),
    )
    assert (
        collect_sorted_values(
            result.groupBy("node").agg(F.sum("links").alias("links")), "links"
        )
        == [2 * 299] * 300
    )
    assert (
        collect_sorted_values(result.groupBy(F.spark_partition_id()).count(), "count")
        == [100] * 3 + [200] * 3
    )
    assert get_physical_plan(result).count("- Exchange") == 1
