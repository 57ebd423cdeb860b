"""Streaming ingestion of CSV sheets into the raw layer.

The stream is a listing of complete files, and each micro-batch reads the lines of its own files. This keeps
every sheet in the same batch as its header, while still letting many tasks read a large file in parallel.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wastelens.operators.lookup import lookup_join, filter_to_key_range
from wastelens.plans.land import land_sheets, stream_checkpoint
from wastelens.scratch import materialize
from wastelens.sources import storage
from wastelens.sources.files import describe_files, literal_path, read_csv_lines
from wastelens.sources.lake import DEFAULT_TABLE, Lake
from wastelens.sources.sheets import Sheets
from wastelens.streaming.runner import FILES_PER_BATCH, read_file_stream, start

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def land_arriving_sheets(
    file_stream: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    lake: Lake,
    table: str = DEFAULT_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each listed file into ``raw/<table>`` exactly once. ``read_lines`` returns the lines of a batch of files.

    Each batch is identified by the stream ID from the checkpoint and its batch ID. A replayed batch therefore
    overwrites only its own earlier attempt, never the output of a full load or another stream.
    """
    spark = file_stream.sparkSession
    checkpoint = stream_checkpoint(lake, table)

    def land_batch(files: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(storage.read_text(spark, f"{checkpoint}/metadata"))["id"]
        sheets = Sheets(
            files.drop("path"), read_lines(files), from_files="path" in files.columns
        )
        land_sheets(sheets, lake, table, f"{stream_id}-{batch_id}")

    return start(
        spark, file_stream.writeStream.foreachBatch(land_batch), checkpoint, every
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return the recursive file listing of a folder as a stream.

    A file is treated as complete as soon as it appears, unless its name starts with ``_`` or ``.``. Upload
    files under such a name or to another location, then rename them into place.
    """
    files = read_file_stream(
        spark,
        folder,
        _BINARY_FILE_SCHEMA,
        files_per_batch,
        "binaryFile",
        recursiveFileLookup="true",
    )
    return describe_files(files)


def lines_in_files(files: DataFrame) -> DataFrame:
    """Read the lines of a ``watch_folder`` batch. The batch size limits how many paths are collected to the driver."""
    paths = [literal_path(row["path"]) for row in files.select("path").collect()]
    return read_csv_lines(files.sparkSession, paths)


def lines_in_table(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``lines`` to a batch's files in one scan, using Parquet statistics to skip data outside their ID range."""
    lines_in_range = filter_to_key_range(lines, files, "file_id")
    return materialize(
        lookup_join(lines_in_range, files.select("file_id"), ["file_id"], "left_semi")
    )
