"""Shared steps for near-duplicate detection: exact deduplication, blockwise comparison and clustering.

Exact duplicates are collapsed into one *item* before comparison. Items are partitioned into *blocks* of bounded
size, and each task compares one pair of blocks. A comparison emits a link count per item and one edge connecting
it to its local component, so a large near-duplicate group is spread over many tasks and its pairs are never
materialized as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.operators.components import find_local_components, with_components
from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize
from wastelens.session import shuffle_partitions

BLOCK_ITEMS = 1024

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def digest(value: Column | str) -> Column:
    """Return a 128-bit fingerprint. A 64-bit hash would collide on a corpus with billions of rows."""
    return F.struct(
        F.xxhash64(F.lit(1), value).alias("high"),
        F.xxhash64(F.lit(2), value).alias("low"),
    ).alias("digest")


def make_block_id(group: Column, slice_index: Column) -> Column:
    """Build a block id from a group key and a zero-based slice index."""
    return F.struct(
        group.cast("long").alias("group"), slice_index.cast("long").alias("slice")
    )


def collapse_exact_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Materialize one item per ``digest`` with a ``node`` id, ``copies``, ``first_id`` and the remaining columns."""
    other_aggs = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("digest", id_column)
    ]
    items = df.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min(id_column).alias("first_id"), *other_aggs
    )
    return materialize(items.withColumn("node", F.monotonically_increasing_id()))


def compare_block_pairs(
    members: DataFrame, block_pairs: DataFrame, match_fn: Comparison
) -> DataFrame:
    """Compare block pairs, returning ``node``, ``links`` and ``root`` for each matched item in each pair.

    ``members`` holds items with a ``block``, and ``block_pairs`` the distinct ``left``, ``right`` blocks to compare.
    ``match_fn`` takes the members of two blocks and returns a boolean match matrix. ``links`` counts the rows an
    item matches, and ``root`` identifies its connected component within the block pair.
    """

    def compare_pair(table: pa.Table) -> pa.Table:
        left = table.filter(table["on_left"])
        right = table.filter(pc.invert(table["on_left"]))
        nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
        if len(right):
            matches = match_fn(left, right)
            link_counts = np.concatenate(
                [
                    matches @ right["copies"].to_numpy(),
                    left["copies"].to_numpy() @ matches,
                ]
            )
        else:
            matches = np.triu(match_fn(left, left), 1)
            link_counts = (matches | matches.T) @ left["copies"].to_numpy()
        rows, columns = np.nonzero(matches)
        roots = nodes[
            find_local_components(
                len(nodes), rows, columns + len(nodes) - matches.shape[1]
            )
        ]
        return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    pair_lookup = block_pairs.select(
        "left",
        "right",
        F.explode(F.array_distinct(F.array("left", "right"))).alias("block"),
    )
    pair_members = lookup_join(members, pair_lookup, ["block"], "inner").withColumn(
        "on_left", F.col("block") == F.col("left")
    )
    # Block pairs from large groups are the most expensive, so assign them round-robin to avoid skew.
    num_partitions = shuffle_partitions(members.sparkSession)
    pair_index = F.shiftright(
        F.col("right.slice") * (F.col("right.slice") + 1), 1
    ) + F.col("left.slice")
    partition_id = F.pmod(
        F.hash("left.group", "right.group") + pair_index, F.lit(num_partitions)
    ).cast("int")
    partitioned = (
        pair_members.drop("block")
        .withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
    )
    return partitioned.groupBy("task", "left", "right").applyInArrow(
        compare_pair, "node long, links long, root long"
    )


def assign_components(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``: the minimum node reachable from each item over the ``node``-``root`` edges."""
    return with_components(
        items, edges.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )


def build_duplicate_groups(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links``, ``least_id`` and ``keeper`` for items with near or exact duplicates.

    A group is a connected component. ``least_id`` is its minimum id, and ``keeper`` is the digest of the canonical
    item, which holds that id.
    """
    edges = materialize(edges)
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    duplicates = (
        items.join(link_counts, "node", "left")
        .select("node", "digest", "first_id", n_links)
        .filter("n_links > 0")
    )
    members = materialize(assign_components(duplicates, edges))
    canonical = F.min(F.struct(F.col("first_id").isNull(), "first_id", "digest"))
    groups = members.groupBy("component").agg(
        canonical["first_id"].alias("least_id"), canonical["digest"].alias("keeper")
    )
    return lookup_join(members, groups, ["component"]).select(
        "digest", "n_links", "least_id", "keeper"
    )
