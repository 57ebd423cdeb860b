"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass distributes the records uniformly into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of the corpus, which is
split into equally sized shards. Each record crosses the network once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.llm.draws import assign_random_buckets
from wastelens.operators.lookup import row_bytes
from wastelens.operators.ranking import running_totals

BUCKET_BYTES = 8 * 1024 * 1024
_ID_BYTES = 8


def record_size(text_col: str) -> Column:
    """Return a document's size in bytes as read from a shard: its UTF-8 text plus its id."""
    return F.zeroifnull(F.octet_length(text_col)).cast("bigint") + _ID_BYTES


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each document a random ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. The order is deterministic for the same rows and arguments.
    Every row appears exactly once, including duplicates, very long rows and rows with nulls. Duplicates are
    shuffled like any other row. Existing ``shard`` and ``slot`` columns are replaced, and all other columns are
    preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    documents = documents.drop("shard", "slot")
    records = documents.select(
        F.struct("*").alias("record"), row_bytes(documents).alias("bytes")
    )
    buckets = assign_random_buckets(
        records, ["record.doc_id", "record.text"], bucket_bytes, num_shards, seed
    )
    bucket_offsets = running_totals(
        buckets.counts, [F.col("bucket")], {"end": F.col("count")}
    )

    def shuffle_bucket(bucket: pa.Table, offsets: pa.Table) -> pa.Table:
        (metadata,) = offsets.to_pylist()
        # Row order is nondeterministic, so sort by the random draw first. NumPy's shuffle is Fisher-Yates.
        order = np.argsort(bucket["draw"].to_numpy())
        np.random.default_rng([seed % 2**64, metadata["bucket"]]).shuffle(order)
        shard, slot = _assign_shard_slots(
            np.arange(metadata["end"] - metadata["count"], metadata["end"]),
            metadata["end_total"],
            num_shards,
        )
        return pa.table(
            {
                "record": bucket["record"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = records.select("record").schema.add("shard", "integer").add("slot", "long")
    shuffled = (
        buckets.rows.groupBy("bucket")
        .cogroup(bucket_offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    return shuffled.select("record.*", "shard", "slot")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new directory as Parquet, and read it back.

    The output is partitioned into ``shard=<n>`` subdirectories, and each file is sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _assign_shard_slots(
    positions: np.ndarray, total_rows: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global row positions to shards and slots. Remainder rows go to the first shards."""
    shard_size, remainder = divmod(total_rows, num_shards)
    starts = np.arange(num_shards) * shard_size + np.minimum(
        np.arange(num_shards), remainder
    )
    shard = np.searchsorted(starts, positions, side="right") - 1
    return shard, positions - starts[shard]
