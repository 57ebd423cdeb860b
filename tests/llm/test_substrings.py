"""Tests for recompression, and for substring deduplication against a brute-force index of all windows."""

import hashlib
import math
import random

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, sample_dir
from wastelens.llm.queries import substring_dedup
from wastelens.llm.recompression import anchors
from wastelens.llm.substrings import remove_duplicate_substrings


def brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_ranks: dict[tuple, float] = {}
    for _, rank, words in ranked_docs:
        min_ranks |= {
            ngram: min(rank, min_ranks.get(ngram, rank)) for ngram in get_ngrams(words)
        }
    results = []
    for doc_id, rank, words in ranked_docs:
        removed = {
            start + i
            for start, ngram in enumerate(get_ngrams(words))
            if min_ranks[ngram] < rank
            for i in range(window)
        }
        boundaries = sorted(
            index
            for index in range(len(words) + 1)
            if (index in removed) != (index - 1 in removed)
        )
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append((doc_id, len(words), len(removed), spans, deduplicated_text))
    return results


@pytest.mark.parametrize("window", [1, 4, 13, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 500])
def test_equal_windows_have_equal_anchors_regardless_of_position(alphabet, window):
    rng = np.random.default_rng(alphabet)
    token_ids = rng.integers(2**64, size=alphabet, dtype=np.uint64)
    passages = [
        np.repeat(rng.choice(token_ids, 70), rng.choice([1, 1, 1, 2, 9], 70))
        for _ in range(30)
    ]
    words = np.concatenate(
        [passages[n % 30][rng.integers(40) : -rng.integers(1, 40)] for n in range(300)]
    )
    seen = {}
    for start, anchor in enumerate(anchors(words, window)):
        assert (
            seen.setdefault(words[start : start + window].tobytes(), anchor) == anchor
        )
    assert anchors(words[100 : 100 + window], window).tolist() == [
        seen[words[100 : 100 + window].tobytes()]
    ]


@pytest.mark.parametrize("window", [3, 13])
def test_deduplication_across_chunks_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 300)
    full_window = generate_text(rng, window)
    partial_window = generate_text(rng, window - 1)
    texts = [
        *(
            f"{generate_text(rng, n)}\n{part} {generate_text(rng, n)}"
            for n in range(20)
            for part in (passage, full_window, partial_window)
        ),
        *(replace_random_words(rng, original, 12) for _ in range(20)),
        *(generate_text(rng, 400, vocabulary=2) for _ in range(10)),
        *("la " * count for count in (window - 1, window, 500)),
        *[
            "tick tock " * 40,
            "tock tick " * 7,
            f"{generate_text(rng, 30)} " * 3,
            passage.upper(),
        ],
    ]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_texts()]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), window, chunk_bytes=20_000),
        brute_force_deduplicate(rows, window),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, []), 13).collect() == []


def test_query_matches_brute_force_on_sample_data(spark):
    expected = brute_force_deduplicate(
        read_sample_rows("documents", "doc_id", "text"), 13
    )
    digests = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected
    ]
    assert_same_rows(substring_dedup(spark, sample_dir("sf0.01")), digests)
