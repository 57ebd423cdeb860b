"""Cube aggregation with an exact distinct count of a column whose cardinality is close to the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import sum_columns
from wastelens.session import shuffle_partitions


def cube_with_distinct(
    totals: DataFrame, keys: Sequence[str], distinct_column: str
) -> DataFrame:
    """Cube by ``keys``, returning ``grouping_id``, the distinct count ``members`` and sums of the other columns.

    ``totals`` has one row per ``distinct_column`` value and cell, so no value has more rows than the result has
    cells. Spark's cube would replicate each row for every grouping set and shuffle the copies. Repartitioning by
    ``distinct_column`` first aggregates the copies within each partition, so only per-cell sums are shuffled again.
    """
    sums = sum_columns(
        *(name for name in totals.columns if name not in (*keys, distinct_column))
    )
    masked_keys = {
        key: F.when(F.bit_get("grouping_id", F.lit(bit)) == 0, F.col(key))
        for bit, key in enumerate(reversed(keys))
    }
    return (
        totals.repartition(shuffle_partitions(totals.sparkSession), distinct_column)
        .withColumn(
            "grouping_id", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(keys) - 1)))
        )
        .withColumns(masked_keys)
        .groupBy("grouping_id", *keys, distinct_column)
        .agg(*sums)
        .groupBy("grouping_id", *keys)
        .agg(F.count(distinct_column).alias("members"), *sums)
    )
