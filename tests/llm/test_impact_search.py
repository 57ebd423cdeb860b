"""Tests for impact-ordered search, validated against brute-force scoring of every pair."""

import numpy as np
import pytest

from tests.llm.support import (
    embeddings,
    make_edge_case_vectors,
    pad_vector,
    read_sample_rows,
)
from tests.support import assert_same_rows, sample_dir
from wastelens.llm.impact_search import Shard, build_index, search
from wastelens.llm.queries import exact_top_k_search


def brute_force_top_k(
    rows: list[tuple], queries: list[tuple], dim: int, k: int
) -> list[tuple]:
    def quantize(vector_rows: list[tuple]) -> list[tuple]:
        padded_rows = (
            (vec_id, pad_vector(vector, dim))
            for vec_id, vector in vector_rows
            if vec_id is not None
        )
        return [
            (vec_id, np.floor(64 * vector).astype(int))
            for vec_id, vector in padded_rows
            if vector is not None
        ]

    candidates, results = quantize(rows), []
    for query_id, query in quantize(queries):
        ranked = sorted(
            (-int(vector @ query), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def test_search_is_exact_across_shards_and_blocks_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 8)) / 8
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist(), start=-40), *make_edge_case_vectors(8)]
    queries = rows[::9] + make_edge_case_vectors(8)
    index = build_index(embeddings(spark, rows), 64, shard_components=2000)
    assert index.count == 3
    assert_same_rows(
        search(index, embeddings(spark, queries), 4, block_queries=30),
        brute_force_top_k(rows, queries, 8, 4),
    )


@pytest.mark.parametrize("largest", [1, 3, 50, 10**7])
def test_shard_search_is_exact_for_small_and_large_impacts(largest):
    rng = np.random.default_rng(largest)
    vectors = rng.integers(-largest, largest + 1, (900, 12))
    ids = np.arange(900)
    vectors[:5] = 0
    query_ids, result_ids, scores = Shard.of(ids, vectors).best(
        ids[:60], vectors[:60], 5
    )
    for query_id in range(60):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        assert (
            list(zip(-scores[query_ids == query_id], result_ids[query_ids == query_id]))
            == ranked[:5]
        )


def test_search_terminates_early_when_few_impacts_dominate():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (3000, 32))
    ids = np.arange(3000)
    vectors[ids, ids % 32] = rng.integers(100, 1000, 3000)
    shard = Shard.of(ids, vectors)
    candidate_mask, postings_read = shard.possible_members(ids[:20], vectors[:20], 3)
    assert (
        postings_read < len(shard.postings) / 10
        and candidate_mask.sum(axis=0).max() <= 48
    )


def test_returns_all_candidates_when_fewer_than_k_and_excludes_overflowing_vectors(
    spark,
):
    df = embeddings(spark, [(0, [1.0]), (1, [-0.001]), (2, [1e30])])
    assert_same_rows(
        search(build_index(df, 64), df, 20), [(0, 1, 1, -64), (1, 1, 0, -64)]
    )


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = embeddings(spark, [])
    non_empty_df = embeddings(spark, [(1, [1.0])])
    assert search(build_index(empty_df, 64), non_empty_df, 3).collect() == []
    assert search(build_index(non_empty_df, 64), empty_df, 3).collect() == []


def test_query_returns_top_k_for_every_twentieth_sample_row(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding")
    result = exact_top_k_search(spark, sample_dir("sf0.01"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result,
        brute_force_top_k(rows, [row for row in rows if row[0] % 20 == 0], 64, 20),
    )
