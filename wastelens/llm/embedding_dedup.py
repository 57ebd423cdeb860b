"""Near-duplicate detection for embeddings, based on Abbas et al., "SemDeDup" (2023).

Spherical k-means clusters the vectors into cells, and only vectors in the same cell are compared. Each vector is
assigned to several nearest cells to catch similar pairs across cell boundaries; a pair is counted only in its
lowest-numbered shared cell. Large cells are split into blocks and compared exhaustively, one block pair at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.arrays import (
    flatten_list_array,
    to_list_array,
    to_matrix,
    offsets_to_parent_indices,
)
from wastelens.llm.linking import (
    BLOCK_ITEMS,
    make_block_id,
    collapse_exact_duplicates,
    compare_block_pairs,
    digest,
    build_duplicate_groups,
)
from wastelens.llm.vectors import is_finite
from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize

# Maximum number of vector components in the k-means training sample, which also bounds the centroid matrix size.
SAMPLE_COMPONENTS = 16_000_000

_SAMPLE_PER_CELL = 24
_KMEANS_ITERATIONS = 10
_DOT_PRODUCTS_PER_BATCH = 4_000_000


def deduplicate_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    cells_per_vector: int | None = None,
    sample_components: int = SAMPLE_COMPONENTS,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (smallest connected id) and ``kept`` for each vector.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``. The number of cells
    is twice the square root of the distinct vector count. ``cells_per_vector`` trades runtime for recall; by default
    it grows with the number of cells, giving about 99% recall at a similarity of 0.9 and more for closer pairs.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked. Shorter vectors
    are zero-padded. Duplicate rows are linked to each other and each produce an output row. Rows with a null id are
    compared but never marked as kept. Other columns are dropped. Empty input returns an empty result.
    """
    is_valid = is_finite("embedding") & F.exists(
        "embedding", lambda component: component != 0
    )
    digest_col = F.when(is_valid, digest("embedding")).alias("digest")
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"), digest_col, "embedding"
    )
    distinct_df = collapse_exact_duplicates(
        vectors_df.dropna(subset="digest"), "vec_id"
    )
    centroids = _fit_centroids(distinct_df, sample_components)
    n_probes = min(
        len(centroids), cells_per_vector or math.ceil(math.log2(len(centroids)) / 2) + 1
    )
    assigned_df = materialize(
        _assign_cells(distinct_df.drop("first_id"), centroids, n_probes)
    )

    exploded_df = assigned_df.select("*", F.explode("cells").alias("cell"))
    cells_df = materialize(
        exploded_df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_items).alias("slices")
        )
    )
    block = make_block_id(F.col("cell"), F.pmod("digest.low", "slices")).alias("block")
    # Safe to broadcast: the number of cells is bounded by the sample size.
    members_df = exploded_df.join(F.broadcast(cells_df), "cell").select(
        block, "node", "copies", "embedding", "cell", "cells"
    )

    def compute_link_mask(left: pa.Table, right: pa.Table) -> np.ndarray:
        is_similar = (
            _cosine_similarities(
                left["embedding"], right["embedding"], centroids.shape[1]
            )
            >= threshold
        )
        return is_similar & ~_shares_earlier_cell(left, right)

    groups_df = build_duplicate_groups(
        distinct_df,
        compare_block_pairs(
            members_df, _build_block_pairs(cells_df), compute_link_mask
        ),
    )
    component_id = F.coalesce("least_id", "vec_id")
    return lookup_join(vectors_df.drop("embedding"), groups_df, ["digest"]).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def spherical_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit unit-norm centroids by cosine similarity. ``sample`` must be shuffled, as its first rows seed them."""
    sample = _l2_normalize(sample)
    centroids = sample[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _l2_normalize(sums[is_nonzero])
    return centroids


def _fit_centroids(vectors_df: DataFrame, sample_components: int) -> np.ndarray:
    n_vectors, dim = vectors_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_vectors:
        return np.ones((1, 1), np.float32)
    sample_size = max(
        1, min(2 * math.isqrt(n_vectors) * _SAMPLE_PER_CELL, sample_components // dim)
    )
    # Digests are uniformly distributed, so this is a deterministic random sample. The filter oversamples by about 2x.
    sampled_df = vectors_df.filter(
        F.pmod("digest.high", F.lit(n_vectors)) < 2 * sample_size + _SAMPLE_PER_CELL
    )
    sample = (
        sampled_df.orderBy("digest.low")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    return spherical_kmeans(
        to_matrix(sample, dim, np.float64), max(1, len(sample) // _SAMPLE_PER_CELL)
    )


def _assign_cells(
    vectors_df: DataFrame, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    centroids_bc = vectors_df.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _l2_normalize(
                to_matrix(batch["embedding"], centroids_bc.value.shape[1], np.float64)
            )
            nearest = _find_nearest_centroids(
                unit_vectors, centroids_bc.value, n_probes
            )
            yield batch.append_column(
                "cells",
                to_list_array(np.arange(len(batch) + 1) * n_probes, nearest.ravel()),
            )

    return vectors_df.mapInArrow(
        assign, vectors_df.schema.toDDL() + ", cells array<int>"
    )


def _build_block_pairs(cells_df: DataFrame) -> DataFrame:
    """Pair each block with itself and with every later block in the same cell."""
    blocks_df = cells_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    pairs_df = blocks_df.withColumn(
        "second", F.explode(F.sequence("first", F.col("slices") - 1))
    )
    return pairs_df.select(
        *(make_block_id(F.col("cell"), F.col(name)) for name in ("first", "second"))
    ).toDF("left", "right")


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(unit_vectors), k), np.int32)
    batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    for start in range(0, len(unit_vectors), batch_size):
        similarities = unit_vectors[start : start + batch_size] @ centroids.T
        for rank in range(k):
            nearest[start : start + batch_size, rank] = best = similarities.argmax(
                axis=1
            )
            similarities[np.arange(len(best)), best] = -np.inf
    return nearest


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(
    left: pa.ChunkedArray, right: pa.ChunkedArray, dim: int
) -> np.ndarray:
    x, y = (_rescale(to_matrix(vectors, dim, np.float64)) for vectors in (left, right))
    return (
        x @ y.T / np.sqrt(np.outer(np.square(x).sum(axis=1), np.square(y).sum(axis=1)))
    )


def _shares_earlier_cell(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that also share a cell with a lower index than the current one."""
    (left_cells, left_offsets), (right_cells, right_offsets) = flatten_list_array(
        left["cells"]
    ), flatten_list_array(right["cells"])
    earlier_cells = np.intersect1d(
        left_cells[left_cells < left["cell"][0].as_py()], right_cells
    )

    def build_membership_matrix(cells: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        mask = np.isin(cells, earlier_cells)
        matrix = np.zeros((len(offsets) - 1, len(earlier_cells)), np.float32)
        matrix[
            offsets_to_parent_indices(offsets)[mask],
            np.searchsorted(earlier_cells, cells[mask]),
        ] = 1
        return matrix

    return (
        build_membership_matrix(left_cells, left_offsets)
        @ build_membership_matrix(right_cells, right_offsets).T
        > 0
    )
