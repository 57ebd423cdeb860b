"""Tests for embedding deduplication, validated against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.support import (
    embeddings,
    brute_force_components,
    make_edge_case_vectors,
    pad_vector,
)
from tests.support import assert_same_rows, collect_sorted_values, sample_dir
from wastelens.llm.embedding_dedup import deduplicate_embeddings, spherical_kmeans
from wastelens.llm.queries import embedding_near_duplicates

EMBEDDING_DIM = 64


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_and_components_match_brute_force_when_skewed_cells_are_tiled(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(120, EMBEDDING_DIM)))
    dense_cluster = rotate_to_cosine(np.tile(base_vectors[0], (70, 1)), 0.95, rng)
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.93, rng))
    duplicates = [
        *[base_vectors[2]] * 40,
        base_vectors[2] * 1e30,
        base_vectors[2] * 1e-30,
    ]
    vectors = [
        *base_vectors,
        *dense_cluster,
        *chain[1:],
        *duplicates,
        *rotate_to_cosine(base_vectors, 0.899, rng),
    ]
    rows = [
        *((vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)),
        *make_edge_case_vectors(EMBEDDING_DIM),
    ]
    padded_vectors = [pad_vector(vector, EMBEDDING_DIM) for _, vector in rows]
    unit_vectors = np.array(
        [
            l2_normalize(v) if v is not None and v.any() else np.zeros(EMBEDDING_DIM)
            for v in padded_vectors
        ]
    )
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    expected = brute_force_components(
        [vec_id for vec_id, _ in rows], lambda a, b: is_similar[a, b]
    )

    result = deduplicate_embeddings(
        embeddings(spark, rows), cells_per_vector=9, block_items=48
    )
    assert_same_rows(
        result, [(*row, row[0] is not None and row[0] == row[2]) for row in expected]
    )


def test_default_settings_have_high_recall_at_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(5000, EMBEDDING_DIM)))
    vectors = np.concatenate([originals, rotate_to_cosine(originals, 0.901, rng)])
    link_counts = collect_sorted_values(
        deduplicate_embeddings(embeddings(spark, enumerate(vectors.tolist()))),
        "n_links",
    )
    assert set(link_counts) <= {0, 1} and np.mean(link_counts) >= 0.98


def test_spherical_kmeans_recovers_true_centroids():
    rng = np.random.default_rng(3)
    true_centroids = l2_normalize(rng.normal(size=(4, EMBEDDING_DIM)))
    sample = rotate_to_cosine(
        np.tile(true_centroids, (200, 1)), 0.8, rng
    ) * rng.uniform(0.1, 10, (800, 1))
    assert (spherical_kmeans(sample, 4) * true_centroids).sum(axis=1) == pytest.approx(
        1, abs=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_embeddings(embeddings(spark, [])).collect() == []


def test_query_keeps_all_rows_when_sample_has_no_near_duplicates(spark):
    result = embedding_near_duplicates(spark, sample_dir("sf0.001"))
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_same_rows(result, [(vec_id, 0, vec_id, True) for vec_id in range(500)])
