"""Round-trip tests for tokenization and sequence packing, validated against the tokenizer's own output."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    make_edge_case_texts,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, sample_dir
from wastelens.llm import tokens
from wastelens.llm.packing import assemble_sequences, pack, plan_patterns
from wastelens.llm.queries import TOKENIZER_FILENAME, sequence_packing
from wastelens.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path


def expected_pieces(
    rows: list[tuple], capacity: int, tokenizer_filename: str = TOKENIZER_FILENAME
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_filename))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        slices = (
            (start, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        )
        pieces += [
            (doc_id, start, len(piece), len(token_ids), piece.tobytes())
            for start, piece in slices
        ]
    return pieces


def check_packing_efficiency(pieces: list, capacity: int) -> float:
    """Assert that the sequences have no gaps or overlaps, and return the fraction of non-padding tokens."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / len(sequence_lengths) / capacity


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_tokenization(spark, name, by_word):
    rows = make_edge_case_texts() + read_sample_rows(
        "documents", "doc_id", "text", scale="sf0.001"
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(name), 1, 512, by_word
    )
    assert_same_rows(pieces_df, expected_pieces(rows, 512, name))


def test_token_ids_are_stable_across_word_cache_hits_and_evictions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(tokens, "_WORDS_REMEMBERED", 3000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = (
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
        + [(1000, None)] * 9
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        1,
        512,
        by_word=True,
    )
    assert_same_rows(pieces_df, expected_pieces(rows, 512))


def test_pieces_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_texts() + [(77, "the same short text")] * 200
    packed_df = pack(
        tokenize_into_pieces(
            documents(spark, rows),
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            1,
            300,
            True,
        ),
        300,
    )
    sequences = assemble_sequences(packed_df, 300, pad_id=7).collect()
    unpacked_pieces = []
    for _, token_bytes, pieces in sequences:
        num_tokens = sum(piece["length"] for piece in pieces)
        assert np.frombuffer(token_bytes, "<u4")[num_tokens:].tolist() == (
            [] if num_tokens.bit_count() == 1 else [7] * (300 - num_tokens)
        )
        unpacked_pieces += [
            (
                p["doc_id"],
                p["start"],
                token_bytes[4 * p["offset"] : 4 * (p["offset"] + p["length"])],
            )
            for p in pieces
        ]
    assert_same_rows(
        unpacked_pieces,
        [
            (doc_id, start, token_bytes)
            for doc_id, start, _, _, token_bytes in expected_pieces(rows, 300)
        ],
    )


@pytest.mark.parametrize("seed", range(5))
def test_plan_covers_length_histogram_with_bounded_pattern_count(seed):
    rng = random.Random(seed)
    histogram = {rng.randint(1, 128): rng.choice([1, 7, 10**12]) for _ in range(80)}
    patterns = plan_patterns(histogram, 128)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 128
        )
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_plan_fills_shortest_pack_first_and_groups_short_pieces_of_equal_length():
    assert [pattern.runs for pattern in plan_patterns({8: 1, 6: 1, 1: 1}, 10)] == [
        ((8, 1),),
        ((6, 1), (1, 1)),
    ]
    assert [
        (pattern.runs, pattern.sequences) for pattern in plan_patterns({3: 7}, 10)
    ] == [
        (((3, 3),), 2),
        (((3, 1),), 1),
    ]


def test_pack_drops_null_and_zero_length_pieces_and_rejects_oversized_ones(spark):
    pieces_df = add_conflicting_columns(
        make_df(spark, [{"n": n} for n in (None, 0, 4, 4)], "n long")
    ).drop("length")
    pieces_df = pieces_df.withColumnRenamed("n", "length")
    assert_same_rows(
        pack(pieces_df, 8).select("rank", "sequence_id", "offset"),
        [("extra", 0, 0), ("extra", 0, 4)],
    )
    with pytest.raises(ValueError, match="2 pieces are longer"):
        pack(pieces_df, 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_into_pieces(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME), 1, 8
            ),
            8,
        ).collect()
        == []
    )


def test_query_packs_sample_with_minimal_padding(spark):
    result_rows = sequence_packing(spark, sample_dir("sf0.01")).collect()
    expected = expected_pieces(read_sample_rows("documents", "doc_id", "text"), 2048)
    assert_same_rows(
        [row[:5] for row in result_rows],
        [(*piece[:3], zlib.crc32(piece[4]), piece[3]) for piece in expected],
    )
    assert check_packing_efficiency(result_rows, 2048) > 0.99
