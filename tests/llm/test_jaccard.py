"""Tests for the n-gram Jaccard similarity join, validated against a brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    replace_random_words,
    brute_force_components,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_sorted_values, sample_dir
from wastelens.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_by_jaccard,
    compute_jaccard_similarities,
)
from wastelens.llm.queries import ngram_jaccard_join


def extract_ngrams(text: str | None) -> set[tuple]:
    words = [word.lower() for word in split_on_whitespace(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def jaccard_similarity(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size and intersection_size / (
        len(a) + len(b) - intersection_size
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    ngram_sets = [extract_ngrams(text) for _, text in rows]
    components = brute_force_components(
        [doc_id for doc_id, _ in rows],
        lambda a, b: jaccard_similarity(ngram_sets[a], ngram_sets[b]) >= 0.8,
    )
    return [
        (doc_id, cluster_id, link_count)
        for doc_id, link_count, cluster_id in components
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Generate partially linked near duplicates, a shared passage, a chain, exact duplicates and borderline pairs."""
    rng = random.Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    threshold_text = generate_text(rng, 14)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *(replace_random_words(rng, original, rng.randrange(5)) for _ in range(150)),
        *(f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(60)),
        *chain,
        *[generate_text(rng, 40)] * 80,
        *(
            threshold_text,
            threshold_text.rsplit(" ", 2)[0],
            "too short",
            "TOO\tshort",
            "too short too",
        ),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_links_and_clusters_match_brute_force_when_large_groups_are_tiled(
    spark, as_if_large
):
    rows = make_near_duplicate_rows() + make_edge_case_texts()
    assert_same_rows(
        cluster_by_jaccard(documents(spark, rows), JaccardSettings(block_items=16)),
        brute_force_clusters(rows),
    )


def test_deduplication_matches_brute_force_without_comparing_within_large_clusters(
    spark,
):
    rows = make_near_duplicate_rows()
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), JaccardSettings(block_items=16)
    )
    assert collect_sorted_values(deduplicated_df, "doc_id") == sorted(
        {cluster_id for _, cluster_id, _ in brute_force_clusters(rows)}
    )


def test_similarities_are_exact_across_multiple_stripes():
    rng = random.Random(2)
    long_text = generate_text(rng, 3000)
    texts = [replace_random_words(rng, long_text, 40) for _ in range(4)] + [
        generate_text(rng, 300, vocabulary=3) for _ in range(4)
    ]
    similarities = compute_jaccard_similarities(
        pa.chunked_array([texts[::2]]), pa.chunked_array([texts[1::2]]), 5
    )
    assert similarities.tolist() == [
        [jaccard_similarity(extract_ngrams(a), extract_ngrams(b)) for b in texts[1::2]]
        for a in texts[::2]
    ]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99), (1.0, 0.99)]
)
def test_lsh_banding_meets_target_recall_within_hash_budget(threshold, recall):
    bands, rows_per_band = JaccardSettings(threshold=threshold, recall=recall).banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** bands >= recall
        and bands * rows_per_band <= 300
    )
    assert (
        1 - (1 - threshold ** (rows_per_band + 1)) ** (300 // (rows_per_band + 1))
        < recall
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    df = documents(
        spark,
        [
            (5, text),
            (3, replace_random_words(rng, text, 1)),
            (4, text),
            *make_edge_case_texts(),
        ],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        None,
        -(2**62),
        3,
        *range(9001, 9008),
        9007,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark):
    expected = brute_force_clusters(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    assert any(link_count for *_, link_count in expected)
    assert_same_rows(ngram_jaccard_join(spark, sample_dir("sf0.001")), expected)
