"""Seeded random row keys, and random assignment of rows to buckets that fit in memory.

Keys are hashes of the row values, so they are stable across task retries and independent of partitioning.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import running_totals_in_blocks
from wastelens.scratch import materialize


class RandomKeyedRows(NamedTuple):
    """Rows with a random key (``draw``), and a materialized ``summary`` that avoids rescanning the text."""

    rows: DataFrame
    summary: DataFrame


class BucketedRows(NamedTuple):
    """Rows with ``draw`` and ``bucket`` columns, the row ``count`` per ``bucket``, and the number of buckets."""

    rows: DataFrame
    counts: DataFrame
    number: int


def add_random_keys(
    df: DataFrame, key_cols: Sequence[str], summary_cols: Sequence[str], seed: int
) -> RandomKeyedRows:
    """Add ``draw``, a uniformly distributed 64-bit hash of ``key_cols`` and the seed.

    Rows with duplicate keys are numbered and rehashed, so that every duplicate gets its own random key.
    """
    keyed_df = df.withColumn("draw", F.xxhash64(F.lit(seed), *key_cols))
    summary_df = materialize(keyed_df.select("draw", *summary_cols))
    dup_keys_df = materialize(
        summary_df.groupBy("draw").count().filter(F.col("count") > 1).select("draw")
    )
    if dup_keys_df.isEmpty():
        return RandomKeyedRows(keyed_df, summary_df)

    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    dup_rows_df = materialize(
        lookup_join(keyed_df, dup_keys_df, ["draw"], "left_semi").withColumns(
            position_cols
        )
    )
    numbered_df = running_totals_in_blocks(
        dup_rows_df, F.col("part"), [F.col("place")], {"copy": F.lit(1)}, ["draw"]
    )
    rekeyed_df = numbered_df.withColumn("draw", F.xxhash64("draw", "copy"))

    def rekey_duplicates(base_df: DataFrame) -> DataFrame:
        return lookup_join(base_df, dup_keys_df, ["draw"], "left_anti").unionByName(
            rekeyed_df.select(base_df.columns)
        )

    return RandomKeyedRows(rekey_duplicates(keyed_df), rekey_duplicates(summary_df))


def assign_random_buckets(
    df: DataFrame,
    key_cols: Sequence[str],
    bucket_bytes: int,
    min_buckets: int,
    seed: int,
) -> BucketedRows:
    """Assign rows uniformly to at least ``min_buckets`` buckets, targeting a ``bytes`` sum of ``bucket_bytes`` each."""
    keyed_df, summary_df = add_random_keys(df, key_cols, ["bytes"], seed)
    total_bytes = summary_df.agg(F.sum("bytes")).first()[0] or 0
    n_buckets = max(math.ceil(total_bytes / bucket_bytes), min_buckets)
    bucket = F.pmod("draw", F.lit(n_buckets)).alias("bucket")
    return BucketedRows(
        keyed_df.select("*", bucket).drop("bytes"),
        summary_df.groupBy(bucket).count(),
        n_buckets,
    )
