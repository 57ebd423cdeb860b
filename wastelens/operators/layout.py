"""Repartitioning for partitioned writes. Without it, every task would write a small file for every day."""

import contextlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from wastelens.session import shuffle_partitions

# A task sorts its rows by partition before writing, and spills to disk if they do not fit in memory.
ROWS_PER_TASK = 1_000_000
MIN_SLICE_ROWS = 50_000
# Minimum cost of a slice, in rows, so that the tiny files are not all assigned to one task.
FILE_COST_ROWS = 5_000
SPLIT_BYTES = 16 * 1024 * 1024

_KEY = "_partition_key"
_TASK = "_task"
_TASKS = "_tasks_of_slices"
_PLAIN_TYPES = (NumericType, StringType, DateType, TimestampType, TimestampNTZType)
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


def cluster_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns, letting adaptive query execution split large partitions."""
    return df.hint("rebalance", *columns)


def cluster_evenly(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign tasks to each partition in proportion to its row count: one for a small day, many for a skewed one.

    Rows are counted first in an extra pass over the partition columns, so streaming input is not supported. This
    collects one count per input task and one per table partition, which the catalog lists anyway. The shuffle
    is skipped if the counts show that the data is already evenly clustered.
    """
    spark = df.sparkSession
    keyed_df = df.withColumn(_KEY, F.xxhash64(*columns))
    file_counts_df = keyed_df.groupBy(_KEY, F.spark_partition_id().alias(_TASK)).count()
    aggregates = F.sum("count").alias("rows"), F.count("*").alias("files")
    stats = (
        file_counts_df.groupingSets([[_KEY], [_TASK]], _KEY, _TASK)
        .agg(*aggregates)
        .collect()
    )
    partition_stats = [stat for stat in stats if stat[_TASK] is None]
    task_loads = [stat.rows for stat in stats if stat[_KEY] is None]

    # A task gets at most the mean load plus one slice, so each is capped at half of the per-task limit.
    num_tasks = max(
        shuffle_partitions(spark), math.ceil(2 * sum(task_loads) / ROWS_PER_TASK)
    )
    slice_rows = max(sum(task_loads) / num_tasks, MIN_SLICE_ROWS)
    assignments = _assign_slices_to_tasks(
        {stat[_KEY]: stat.rows for stat in partition_stats}, slice_rows, num_tasks
    )
    if (
        all(stat.files <= len(assignments[stat[_KEY]]) for stat in partition_stats)
        and all(load <= 2 * slice_rows for load in task_loads)
        and len(task_loads) >= len(set().union(*assignments.values()))
    ):
        return df

    task_map_df = spark.createDataFrame(
        pa.table({_KEY: list(assignments), _TASKS: list(assignments.values())})
    )
    task = F.get(_TASKS, F.pmod(_deterministic_salt(df), F.size(_TASKS)).cast("int"))
    joined_df = keyed_df.join(F.broadcast(task_map_df), _KEY, "left").withColumn(
        _TASK, F.zeroifnull(task).cast("int")
    )
    return joined_df.drop(_KEY, _TASKS).repartitionById(num_tasks, _TASK).drop(_TASK)


@contextlib.contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each input split to one row group or ``SPLIT_BYTES`` of a single file.

    A wide shuffle buffers all rows of an input task, and a default-sized Parquet split decompresses to more than
    fits in task memory. Small splits also preserve the task layout of data that was clustered when written.
    """
    split_size = str(SPLIT_BYTES)
    previous_conf = {
        key: value
        for key in _SPLIT_SETTINGS
        if (value := spark.conf.get(key, None)) != split_size
    }
    for key in previous_conf:
        spark.conf.set(key, split_size)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _assign_slices_to_tasks(
    row_counts: Mapping[int, int], slice_rows: float, num_tasks: int
) -> dict[int, list[int]]:
    """Return the task ids for each partition's slices, assigned largest first to the least loaded task."""
    slice_counts = {
        key: math.ceil(row_count / slice_rows) for key, row_count in row_counts.items()
    }
    load_heap = [(0.0, task) for task in range(num_tasks)]
    assignments = {key: [] for key in row_counts}
    for num_rows, key in sorted(
        ((row_counts[key] / slice_counts[key], key) for key in row_counts), reverse=True
    ):
        for _ in range(slice_counts[key]):
            load, task = load_heap[0]
            heapq.heapreplace(load_heap, (load + max(num_rows, FILE_COST_ROWS), task))
            assignments[key].append(task)
    return assignments


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that selects a row's slice and is stable across task retries.

    The value hash splits a partition held by a single input task, and the input partition id splits duplicate rows.
    """
    plain_columns = [
        field.name for field in df.schema if isinstance(field.dataType, _PLAIN_TYPES)
    ]
    values = (F.col("`" + name.replace("`", "``") + "`") for name in plain_columns)
    return F.hash(F.struct(*values)).cast("long") + F.spark_partition_id()
