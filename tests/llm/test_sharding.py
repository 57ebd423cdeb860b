"""Tests for the external shuffle: row preservation, balanced shards and reproducible random order."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from tests.llm.support import documents, make_edge_case_texts, read_sample_rows
from tests.support import assert_same_rows, sample_dir
from wastelens.llm.draws import assign_random_buckets
from wastelens.llm.queries import shuffled_shards
from wastelens.llm.sharding import shuffle_into_shards, write_shards

SKEWED_ROWS = [
    *((doc_id, f"text {doc_id}") for doc_id in range(2000)),
    *[(-1, "the same row")] * 1000,
]


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert (
        len(slots_by_shard) == num_shards and max(shard_sizes) - min(shard_sizes) <= 1
    )


def test_written_shards_preserve_edge_case_rows_and_columns(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_texts())
    written_df = write_shards(shuffle_into_shards(docs_df, 4), f"{tmp_path}/shards")
    assert_same_rows(written_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))
    assert_balanced_and_contiguous(written_df.collect(), 4)
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(df, seed: int) -> list[int]:
        rows = shuffle_into_shards(
            df.select("doc_id", "text"), 7, seed, bucket_bytes=10_000
        ).collect()
        assert_balanced_and_contiguous(rows, 7)
        return [
            row["doc_id"]
            for row in sorted(rows, key=lambda row: (row["shard"], row["slot"]))
        ]

    docs_df = documents(spark, SKEWED_ROWS)
    shuffled_ids = get_shuffled_ids(docs_df, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(docs_df.repartition(5), 1)
        != get_shuffled_ids(docs_df, 2)
    )
    assert (
        abs(np.corrcoef([n for n in shuffled_ids if n >= 0], range(2000))[0, 1]) < 0.1
    )
    assert all(
        60 < chunk.tolist().count(-1) < 140
        for chunk in np.split(np.array(shuffled_ids), 10)
    )


def test_duplicate_rows_do_not_skew_buckets(spark, as_if_large):
    docs_df = documents(spark, SKEWED_ROWS).selectExpr("doc_id", "text", "100 AS bytes")
    buckets = assign_random_buckets(
        docs_df, ["doc_id", "text"], bucket_bytes=10_000, min_buckets=1, seed=0
    )
    counts = buckets.counts.collect()
    assert_same_rows(buckets.rows.groupBy("bucket").count(), counts)
    assert buckets.number == 30 and max(row["count"] for row in counts) < 150


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert_balanced_and_contiguous(
        shuffle_into_shards(documents(spark, [(1, "a"), (2, "b")]), 5).collect(), 5
    )
    assert shuffle_into_shards(documents(spark, []), 5).collect() == []


def test_query_covers_all_sample_documents(spark):
    actual = shuffled_shards(spark, sample_dir("sf0.01")).collect()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(
        [row[:4] for row in actual],
        [(n, len(text) + 8, zlib.crc32(text), "rows") for n, text in texts],
    )
    assert_balanced_and_contiguous(actual, 24)
