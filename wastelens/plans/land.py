"""Stage one: ingest delivered sheets into the lake as raw Parquet.

No data is dropped. Input that cannot be ingested is quarantined, under ``refused`` for whole files and under
``malformed`` for individual records.
"""

import contextlib
import datetime as dt
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from wastelens.functions.dates import timestamp_ntz_literal
from wastelens.operators.layout import cluster_by
from wastelens.schemas import ARCHIVE_SCHEMA, FILE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from wastelens.sources import sheets as csv
from wastelens.sources import storage
from wastelens.sources.archives import (
    archive_records,
    unpack_archives,
    without_void_rows,
)
from wastelens.sources.files import literal_path, read_sheet_files
from wastelens.sources.lake import DEFAULT_TABLE, Lake, write_folder
from wastelens.sources.sheets import CSV_ENDING, PARQUET_ENDING, Sheets

RECEIVED_DAY = "received_day"
BATCH = "batch"
SHEET_PARTITIONS = (RECEIVED_DAY, BATCH)
SHEET_ORIGIN = ("file_id", "received_at")
ARCHIVE_ORIGIN = ("archive_id", "member_name")
_FULL_DELIVERY_BATCH = "all"
_EXPIRIES = "_expiries"

LANDED_SHEET_SCHEMA = StructType(
    [
        *(FILE_SCHEMA[name] for name in SHEET_ORIGIN),
        *RAW_SCHEMA,
        StructField(RECEIVED_DAY, DateType()),
        StructField(BATCH, StringType()),
    ]
)
LANDED_ARCHIVE_SCHEMA = StructType(
    [
        ARCHIVE_SCHEMA["archive_id"],
        StructField("member_name", StringType()),
        *RAW_SCHEMA,
        FILE_SCHEMA["received_at"],
    ]
)


@dataclass(frozen=True)
class LandingReport:
    """Ingestion counts for a delivery. ``refused_files`` includes archive members and unreadable archives."""

    landed_rows: int
    malformed_rows: int
    refused_files: int


def land(
    source: Sheets | DataFrame, lake: Lake, name: str = DEFAULT_TABLE
) -> LandingReport:
    """Overwrite ``raw/<name>`` with the records from delivered sheets or from a DataFrame of zip archives."""
    return (
        land_sheets(source, lake, name)
        if isinstance(source, Sheets)
        else land_archives(source, lake, name)
    )


def land_sheets(
    sheets: Sheets, lake: Lake, name: str = DEFAULT_TABLE, batch: str | None = None
) -> LandingReport:
    """Parse each ``.csv`` sheet using its own header and write the records to ``raw/<name>``.

    By default this overwrites the whole table, and raises ``ValueError`` if a stream writes to it. With a ``batch``
    name it overwrites only a previous attempt at that batch and preserves other batches. The table is partitioned
    by received date to support retention.
    """
    if batch is None:
        _require_not_streamed(sheets.files.sparkSession, lake, name)

    def write(rows: DataFrame, folder: str, partition_by: Sequence[str]) -> int:
        mode = "everything" if batch is None else "partitions"
        return write_folder(
            rows.withColumn(BATCH, F.lit(batch or _FULL_DELIVERY_BATCH)),
            folder,
            mode,
            partition_by,
        )

    with _persisted_on_disk(csv.sort_out(sheets.records(), SHEET_ORIGIN)) as records:
        valid_df = _items(records).withColumn(RECEIVED_DAY, F.to_date("received_at"))
        # A task reading files writes to few date partitions, but one reading a table of lines may write to all.
        output_df = (
            valid_df if sheets.from_files else cluster_by(valid_df, [RECEIVED_DAY])
        )
        return LandingReport(
            landed_rows=write(output_df, lake.raw(name), SHEET_PARTITIONS),
            malformed_rows=write(
                _extract_faults(records, SHEET_ORIGIN),
                lake.quarantine(name, "malformed"),
                [BATCH],
            ),
            refused_files=write(
                sheets.refused(), lake.quarantine(name, "refused"), [BATCH]
            ),
        )


def land_archives(
    archives: DataFrame, lake: Lake, name: str = DEFAULT_TABLE
) -> LandingReport:
    """Overwrite ``raw/<name>`` with the records from the ``.csv`` members of all valid archives.

    ``received_at`` is set to the start of the archive's received date, which may be null. Raises ``ValueError`` if
    a stream writes to the table.
    """
    _require_not_streamed(archives.sparkSession, lake, name)

    def write(rows: DataFrame, folder: str) -> int:
        return write_folder(rows, folder, "everything")

    # Each archive must be decompressed by a single task. Rebalance so that large archives are parsed in parallel.
    with _persisted_on_disk(unpack_archives(archives).hint("rebalance")) as unpacked_df:
        chunks_df = without_void_rows(unpacked_df).withColumnRenamed(
            "received_on", RECEIVED_DAY
        )
        rejected_df = chunks_df.filter(F.isnotnull("problem")).select(
            *ARCHIVE_ORIGIN, "problem"
        )
        with _persisted_on_disk(
            csv.sort_out(archive_records(chunks_df), [*ARCHIVE_ORIGIN, RECEIVED_DAY])
        ) as records:
            valid_df = _items(records).withColumn(
                "received_at", F.col(RECEIVED_DAY).cast("timestamp_ntz")
            )
            return LandingReport(
                landed_rows=write(valid_df, lake.raw(name)),
                malformed_rows=write(
                    _extract_faults(records, ARCHIVE_ORIGIN),
                    lake.quarantine(name, "malformed"),
                ),
                refused_files=write(rejected_df, lake.quarantine(name, "refused")),
            )


def stream_checkpoint(lake: Lake, name: str) -> str:
    """Return the checkpoint location where the stream writing to ``raw/<name>`` tracks ingested files."""
    return lake.state(name, "landing")


def _require_not_streamed(spark: SparkSession, lake: Lake, name: str) -> None:
    checkpoint = stream_checkpoint(lake, name)
    if storage.exists(spark, checkpoint):
        raise ValueError(
            f"A stream feeds {lake.raw(name)} and would not land its sheets again if they were replaced. Land under "
            f"another name, or give up that stream by removing {checkpoint}"
        )


@contextlib.contextmanager
def _persisted_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist ``rows`` to executor disk to avoid recomputing them for each output."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def _items(records: DataFrame) -> DataFrame:
    return records.filter(F.isnull("fault")).drop("fault")


def _extract_faults(records: DataFrame, lineage_columns: Sequence[str]) -> DataFrame:
    return records.filter(F.isnotnull("fault")).select(*lineage_columns, "fault.*")


def convert_csv_file(spark: SparkSession, path: str, lake: Lake) -> str:
    """Convert a CSV file to ``raw/<stem>.parquet`` and return that path. Raises ``ValueError`` for other formats."""
    file_name = path.rpartition("/")[2]
    if not file_name.endswith(CSV_ENDING):
        raise ValueError(f"Only files named *{CSV_ENDING} can be converted: {path}")
    name = file_name.removesuffix(CSV_ENDING) + PARQUET_ENDING
    land_sheets(read_sheet_files(spark, literal_path(path)), lake, name)
    return lake.raw(name)


def record_expiry(spark: SparkSession, folder: str, cutoff: dt.datetime) -> None:
    """Write an expiry marker so that readers skip rows received at or before ``cutoff``.

    The cutoff is stored in the file name because, unlike file contents, a name cannot be partially written.
    """
    storage.write_text(
        spark, f"{folder}/{_EXPIRIES}/{cutoff.isoformat().replace(':', '_')}", ""
    )


def without_expired(rows: DataFrame, path: str) -> DataFrame:
    """Filter out expired rows if their source ``path`` is a raw table directory or part of one."""
    if "received_at" not in rows.columns:
        return rows
    folder = re.sub(rf"/(?:{RECEIVED_DAY}=.*|part-[^/]*|\*.*)$", "", path)
    expiry_markers = storage.list_folder(rows.sparkSession, f"{folder}/{_EXPIRIES}")
    if not expiry_markers:
        return rows
    cutoff = timestamp_ntz_literal(
        dt.datetime.fromisoformat(max(expiry_markers).replace("_", ":"))
    )
    if RECEIVED_DAY in rows.columns:
        rows = rows.filter(
            F.isnull(RECEIVED_DAY) | (F.col(RECEIVED_DAY) >= F.to_date(cutoff))
        )
    return rows.filter(F.isnull("received_at") | (F.col("received_at") > cutoff))


def read_landed_items(
    spark: SparkSession, lake: Lake, name: str = DEFAULT_TABLE
) -> DataFrame:
    """Read unexpired raw items, regardless of source."""
    return read_landed_sheets(spark, lake, name).select(*RAW_COLUMNS)


def read_landed_sheets(
    spark: SparkSession, lake: Lake, name: str = DEFAULT_TABLE
) -> DataFrame:
    """Read unexpired raw items ingested from sheets, with their source file and received timestamp."""
    return _read_landed(spark, lake.raw(name), LANDED_SHEET_SCHEMA)


def read_landed_archives(
    spark: SparkSession, lake: Lake, name: str = DEFAULT_TABLE
) -> DataFrame:
    """Read unexpired raw items ingested from archives, with their archive ID and member name."""
    return _read_landed(spark, lake.raw(name), LANDED_ARCHIVE_SCHEMA).drop(
        "received_at"
    )


def _read_landed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return without_expired(
        spark.read.schema(schema).parquet(literal_path(folder)), folder
    )
