"""Helpers for building small synthetic test corpora with realistic edge cases."""

import math
import random
import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_dir
from wastelens.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket bytes chunk copies count digest draw evidence label length node offset part place position rank "
    "record row score shard size slot spans target weight words"
).split()


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, null and duplicate IDs, duplicate rows and special characters."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 30)
    null_id_text = generate_text(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "﻿Über  ΟΔΟΣ 東京 😀 é ́a İ K \x00 \x1f\x85 it's | <|endoftext|>"),
        (9006, generate_text(rng, 60_000)),
        *[(9007, duplicate_text)] * 3,
        (9007, generate_text(rng, 20)),
        (-(2**62), f"\n{generate_text(rng, 14)} "),
        (None, duplicate_text),
        *[(None, null_id_text)] * 2,
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, with conflicting extra columns."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    return add_conflicting_columns(
        make_df(spark, records, DOCUMENT_SCHEMA).repartition(3)
    )


def make_edge_case_vectors(dim: int) -> list[tuple[int | None, list | None]]:
    """Return rows covering null, zero, invalid, short and duplicate vectors, and null IDs."""
    valid_vector = (
        np.random.default_rng(99).normal(size=dim).astype(np.float32).tolist()
    )
    invalid_vectors = [
        [value, *valid_vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors = [
        None,
        [],
        [0.0] * dim,
        [0.0] * dim,
        *invalid_vectors,
        *invalid_vectors,
        valid_vector[:-1],
        valid_vector,
    ]
    return [
        *enumerate(vectors, start=9000),
        *[(9020, valid_vector)] * 2,
        (None, valid_vector),
        (None, None),
    ]


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return add_conflicting_columns(
        make_df(spark, records, "vec_id long, embedding array<float>").repartition(3)
    )


def pad_vector(vector: list | None, dim: int) -> np.ndarray | None:
    """Round a vector to the stored float32 precision and zero-pad it to ``dim``. Return None if null or invalid."""
    if vector is None or not all(
        value is not None and math.isfinite(value) for value in vector
    ):
        return None
    return np.pad(np.array(vector, np.float32), (0, dim - len(vector))).astype(
        np.float64
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]),
    )


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    arrow_table = pq.read_table(table_path(sample_dir(scale), table_name))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs and return each row's ID, its degree and the minimum ID in its connected component."""
    neighbours = [
        [b for b in range(len(ids)) if b != a and is_linked(a, b)]
        for a in range(len(ids))
    ]
    result = []
    for node, node_id in enumerate(ids):
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        result.append(
            (
                node_id,
                len(neighbours[node]),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return result
