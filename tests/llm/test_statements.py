"""Compare corpus queries with their reference SQL in DuckDB, using sample, edge-case and synthetic rows."""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    replace_random_words,
    make_edge_case_texts,
    make_edge_case_vectors,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows
from wastelens.llm import queries
from wastelens.sources.tables import table_path
from wastelens.statements import load_statement

# Maps each SQL statement to its Spark query and a column that would be all zeros if the input had no matches.
QUERIES_WITH_SQL = {
    "embedding_near_duplicates": (queries.embedding_near_duplicates, "n_links"),
    "exact_top_k_search": (queries.exact_top_k_search, "score"),
    "ngram_jaccard_join": (queries.ngram_jaccard_join, "n_links"),
    "substring_dedup": (queries.substring_dedup, "n_removed"),
    "common_license_names": (queries.license_scan, "n_base"),
}
FIRST_SYNTHETIC_ID = 1_000_000


def make_synthetic_texts() -> list[str | None]:
    """Build a near-duplicate chain whose endpoints do not match, plus synthetic license names and edge cases."""
    rng = random.Random(1)
    chain = [generate_text(rng, 150)]
    for _ in range(8):
        chain.append(replace_random_words(rng, chain[-1], 2))
    return [
        *chain,
        "MIT-License, cc CC BY; Apache licensed",
        "la " * 40,
        "la " * 13,
        *(t for _, t in make_edge_case_texts()),
    ]


def planted_vectors(sample: list[list[float]]) -> list[list | None]:
    """Build near-duplicates of sample vectors, enough exact duplicates to tie at the top-k cutoff, and edge cases."""
    originals = np.array(sample[:30])
    near_duplicates = originals * np.random.default_rng(1).uniform(
        0.8, 1.2, originals.shape
    )
    return [
        *near_duplicates.tolist(),
        *[sample[0]] * 25,
        *(vector for _, vector in make_edge_case_vectors(len(sample[0]))),
    ]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("corpus"))

    def write_table(
        table: str, columns: dict[str, pa.DataType], make_synthetic_values
    ) -> None:
        sample = read_sample_rows(table, *columns)
        rows = [
            *sample,
            *enumerate(
                make_synthetic_values([value for _, value in sample]),
                start=FIRST_SYNTHETIC_ID,
            ),
        ]
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=pa.schema(columns)),
            table_path(output_dir, table),
        )

    write_table(
        "documents",
        {"doc_id": pa.int64(), "text": pa.string()},
        lambda _: make_synthetic_texts(),
    )
    write_table(
        "embeddings",
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        planted_vectors,
    )
    return output_dir


def compare(spark, name: str, corpus_dir: str) -> None:
    query, metric_column = QUERIES_WITH_SQL[name]
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(table_path(corpus_dir, table)).create_view(table)
    reference = connection.sql(load_statement("wastelens.llm", name))
    expected = reference.fetchall()
    assert any(row[reference.columns.index(metric_column)] for row in expected)
    assert_same_rows(query(spark, corpus_dir).select(reference.columns), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, corpus_dir) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since each is a sequence of small jobs that leaves most cores idle."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        yield {name: pool.submit(compare, spark, name, corpus_dir) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
