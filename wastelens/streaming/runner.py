"""Helpers for reading streaming sources, starting queries and publishing their results."""

import contextlib
import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wastelens.operators.ranking import top_rows
from wastelens.scratch import new_folder
from wastelens.sources.versions import ChangeLog, VersionedTable

FILES_PER_BATCH = 1000

# Without a watermark, state is unbounded, so store it on the executors' disks rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the files arriving in a folder as a stream, with at most ``files_per_batch`` per micro-batch."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    options |= {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
    return spark.readStream.load(folder, file_format, schema, **options)


def replay(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in several micro-batches, to backfill a streaming job from historical data.

    The table is read in place unless it has fewer than ``num_batches`` files, in which case it is copied
    into smaller files without a shuffle.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if len(source_df.inputFiles()) < num_batches:
        path = new_folder(spark, "replay")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(source_df.count() / num_batches)
        ).parquet(path)
        source_df = spark.read.schema(schema).parquet(path)
    return read_file_stream(
        spark, path, schema, max(1, round(len(source_df.inputFiles()) / num_batches))
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until it is stopped. Otherwise
    it processes all available data and terminates.
    """
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    settings = dict(ROCKSDB_STATE_STORE_CONF)
    if spark.sparkContext.master.startswith("local"):
        # Stateful partitions are never coalesced, and 200 state stores on one machine slow down every batch.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _with_default_conf(spark, settings):
        return triggered_writer.option("checkpointLocation", checkpoint).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def publish(table: VersionedTable | ChangeLog, rows: DataFrame, batch_id: int) -> None:
    """Idempotently write a stateful query's output as table version ``batch_id``."""
    if table.has(batch_id):
        # This batch was already written. The replay must still be computed, or the query's state would not advance.
        rows.write.format("noop").mode("append").save()
    else:
        table.write(rows, batch_id)


def make_latest_totals_selector(
    count_column: str, by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that selects the latest running totals per key. ``count_column`` must only increase."""
    return lambda rows: top_rows(rows, [F.desc(count_column)], 1, by).drop("position")


@contextlib.contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
