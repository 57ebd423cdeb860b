"""Connected components of a graph stored as a DataFrame of edges.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star
steps alternate until every component is a star rooted at its minimum node. The number of iterations grows
logarithmically with path length. Each task also merges the edges in its own partition, like a combiner,
which eliminates most iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_MERGE = 1_000_000


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Add ``component`` to ``nodes``: the minimum ``node`` reachable via the undirected edges ``a``-``b``.

    Node ids are 64-bit integers. Each task holds at most about ``edges_per_merge`` edges in memory at a time.
    """
    stars = _contract_to_stars(edges, edges_per_merge)
    return (
        nodes.join(stars, "node", "left")
        .withColumn("component", F.coalesce("parent", "node"))
        .drop("parent")
    )


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for each node of an in-memory graph with zero-based node ids."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _contract_to_stars(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    """Return one row per non-root ``node``, with the minimum node of its component as ``parent``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _merge_edges(chunk) for chunk in _chunk_batches(batches, edges_per_merge)
        )

    links = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    while True:
        # Sort within partitions so that a retried task produces the same chunks and the same edges.
        partitioned = links.hint("rebalance", "parent").sortWithinPartitions(
            "parent", "node"
        )
        links = materialize(
            partitioned.mapInArrow(
                merge_partition, "node bigint, parent bigint"
            ).distinct()
        )
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Apply the large-star step: relink each node from its parent to that parent's minimum parent."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return lookup_join(links, grandparents, ["parent"]).select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return lookup_join(links, _min_parents(links), ["node"]).select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles = links.unpivot([], ["node", "parent"], "role", "id")
    parent_count = F.count_if(F.col("role") == "node")
    child_count = F.count_if(F.col("role") == "parent")
    violation_flags = roles.groupBy("id").agg(
        (parent_count + F.signum(child_count) > 1).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_edges(edges: pa.Table) -> pa.RecordBatch:
    """Replace a chunk of edges with a star forest that has the same connected components."""
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    root = find_local_components(len(ids), *np.split(endpoints, 2))
    ids = ids.astype(np.int64)
    is_child = ids != ids[root]
    return pa.record_batch({"node": ids[is_child], "parent": ids[root][is_child]})
