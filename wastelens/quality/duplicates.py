"""Deduplication, duplicate id detection and diffs between table versions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.comparison import differing_columns, fingerprint
from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize
from wastelens.session import shuffle_partitions

# Limits memory use, since each task holds the rows it compares in memory.
COMPARED_ROWS_PER_TASK = 250_000

_FINGERPRINT, _SOURCE = "_fingerprint", "_source"


def deduplicate_rows(
    rows: DataFrame, rows_per_task: int = COMPARED_ROWS_PER_TASK
) -> DataFrame:
    """Return the distinct rows, with their occurrence counts in ``copies``.

    Run this before processing, which drops the id that distinguishes identical items collected together.
    Rows with a unique fingerprint have no duplicates and are not shuffled. The rest are compared on all columns,
    using enough partitions to give each task about ``rows_per_task`` rows.
    """
    hashed_rows = rows.withColumn(_FINGERPRINT, fingerprint(rows.columns))
    duplicate_hashes = materialize(
        hashed_rows.groupBy(_FINGERPRINT).count().filter(F.col("count") > 1)
    )
    candidate_count = duplicate_hashes.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        shuffle_partitions(rows.sparkSession),
        math.ceil(candidate_count / rows_per_task),
    )
    unique_rows = lookup_join(
        hashed_rows, duplicate_hashes.select(_FINGERPRINT), [_FINGERPRINT], "left_anti"
    )
    candidates = lookup_join(
        hashed_rows, duplicate_hashes.select(_FINGERPRINT), [_FINGERPRINT], "left_semi"
    )
    return (
        _count_duplicates(candidates, num_partitions)
        .unionByName(unique_rows.withColumn("copies", F.lit(1)))
        .drop(_FINGERPRINT)
    )


def repeated_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate ids. ``versions`` is 1 for exact duplicates and higher for conflicting records.

    Ids are counted first so that full rows are shuffled only for the few duplicate ids.
    """
    duplicate_ids = (
        raw.filter(F.isnotnull("id")).groupBy("id").count().filter(F.col("count") > 1)
    )
    return (
        lookup_join(raw, duplicate_ids.select("id"), ["id"], "left_semi")
        .groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            differing_columns(_content_columns(raw)).alias("differing_columns"),
        )
    )


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids whose row content or row count differs between two versions of a table.

    Rows are partially aggregated by id before the shuffle, but callers should still filter out items
    known to be unchanged.
    """
    content_columns = _content_columns(old)
    signed_rows = old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )
    diffs = (
        signed_rows.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.count_if(F.col("sign") < 0).alias("old_rows"),
            F.count_if(F.col("sign") > 0).alias("new_rows"),
            # Signed fingerprints sum to zero for rows present in both versions.
            F.sum(
                F.col("sign") * fingerprint(content_columns).cast("decimal(20)")
            ).alias("balance"),
            differing_columns(content_columns).alias("columns"),
        )
        .filter(F.col("balance") != 0)
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return diffs.select(
        "id",
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        F.when(change_type == "changed", F.col("columns"))
        .otherwise(F.array())
        .alias("changed_columns"),
    )


def _count_duplicates(hashed_rows: DataFrame, num_partitions: int) -> DataFrame:
    """Count identical rows, repartitioning first so that no task holds an entire input split.

    The first aggregation is salted with the input partition id to spread heavily duplicated rows across tasks.
    """
    return (
        hashed_rows.withColumn(_SOURCE, F.spark_partition_id())
        .repartition(num_partitions, _FINGERPRINT, _SOURCE)
        .groupBy(*hashed_rows.columns, _SOURCE)
        .agg(F.count("*").alias("copies"))
        .repartition(num_partitions, _FINGERPRINT)
        .groupBy(*hashed_rows.columns)
        .agg(F.sum("copies").alias("copies"))
    )


def _content_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name != "id"]
