"""Run corpus pipeline stages in sequence, checkpointing each so that an interrupted run can resume.

Each stage attempt writes a new directory ``<stage>/<input_id>-<attempt>`` and adds a success marker on completion.
The input id records lineage: the input files for the first stage, and the upstream attempt for later stages.
Nothing is ever overwritten or deleted, and partial results or results from different input are never reused.
"""

import gc
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.sources import storage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SUCCESS_MARKER = "_finished"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class StageResult(NamedTuple):
    """A stage's output ``rows``, read from ``folder``, and whether they were ``reused`` from an earlier run."""

    name: str
    folder: str
    rows: DataFrame
    reused: bool


def release_executor_memory(spark: SparkSession) -> None:
    """Free executor memory so that usage does not accumulate across stages.

    Executors retain a broadcast table, which takes a full memory page however small it is, until the driver JVM
    garbage-collects its handle. The driver is mostly idle and may not do so for half an hour, so trigger GC here.
    Also cap Arrow batches at 4 MB unless a limit is already configured, because they are allocated off-heap.
    """
    gc.collect()
    spark._jvm.System.gc()
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def fingerprint_files(*tables: DataFrame) -> str:
    """Return a fingerprint that changes whenever a data file of these tables is added, removed or rewritten.

    Only file metadata is used, so no data columns are read. Files without rows are ignored.
    """
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_hashes = [
        table.select(
            F.xxhash64(
                *(table.metadataColumn("_metadata")[field] for field in metadata_fields)
            ).alias("file")
        )
        for table in tables
    ]
    return (
        reduce(lambda a, b: a.union(b), file_hashes)
        .distinct()
        .agg(F.hex(F.zeroifnull(F.bit_xor("file"))))
        .first()[0]
    )


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    documents: DataFrame,
    data_dir: str,
    output_dir: str,
    input_id: str,
) -> Iterator[StageResult]:
    """Run each stage on the checkpointed output of the previous one, yielding results as they complete.

    ``input_id`` identifies the input, for example via ``fingerprint_files``. A stage that has already completed
    under ``output_dir`` for the same input id is skipped, even if its code has changed since.
    """
    spark, df = documents.sparkSession, documents
    for name, stage in stages:
        completed_dir = _find_completed_attempt(spark, f"{output_dir}/{name}", input_id)
        attempt_dir = (
            completed_dir or f"{output_dir}/{name}/{input_id}-{uuid.uuid4().hex}"
        )
        if completed_dir is None:
            stage(spark, df, data_dir).write.parquet(attempt_dir)
            storage.write_text(spark, f"{attempt_dir}/{_SUCCESS_MARKER}", "")
        df = spark.read.parquet(attempt_dir)
        input_id = attempt_dir.rpartition("-")[2]
        yield StageResult(name, attempt_dir, df, reused=completed_dir is not None)


def _find_completed_attempt(
    spark: SparkSession, stage_dir: str, input_id: str
) -> str | None:
    attempts = [
        f"{stage_dir}/{name}"
        for name in storage.list_folder(spark, stage_dir)
        if name.rpartition("-")[0] == input_id
    ]
    return min(
        (
            path
            for path in attempts
            if storage.exists(spark, f"{path}/{_SUCCESS_MARKER}")
        ),
        default=None,
    )
