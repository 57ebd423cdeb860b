"""Stage two: clean raw Parquet and write the processed folder."""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wastelens.operators.cleaning import clean_items, passes_date_check
from wastelens.operators.layout import ROWS_PER_TASK
from wastelens.plans.land import read_landed_items, without_expired
from wastelens.schemas import DROPPED_COLUMNS
from wastelens.sources import storage
from wastelens.sources.lake import DEFAULT_TABLE, Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProcessingReport:
    """Counts of the raw rows that passed and failed the date check."""

    kept_rows: int
    removed_rows: int


def processing_report_aggregates() -> list[Column]:
    """Return the aggregate expressions over raw rows that populate a ``ProcessingReport``."""
    is_valid = passes_date_check()
    return [
        F.count_if(is_valid).alias("kept_rows"),
        F.count_if(~is_valid).alias("removed_rows"),
    ]


def process_raw(
    spark: SparkSession,
    raw_path: str,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    drop: Sequence[str] = DROPPED_COLUMNS,
    replace: bool = False,
) -> ProcessingReport:
    """Clean the Parquet data at ``raw_path`` into ``processed/<table>``, in one scan and without a shuffle.

    Expired deliveries are excluded. Fails if the output folder exists, unless ``replace`` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    return _write_cleaned(
        without_expired(spark.read.parquet(raw_path), raw_path),
        drop,
        lake.processed(table),
        mode,
    )


def process_landed(
    spark: SparkSession,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    drop: Sequence[str] = DROPPED_COLUMNS,
    replace: bool = False,
) -> ProcessingReport:
    """Process the data landed by stage one as ``process_raw`` does, dropping the lineage columns."""
    mode = "overwrite" if replace else "errorifexists"
    return _write_cleaned(
        read_landed_items(spark, lake, table), drop, lake.processed(table), mode
    )


def append_processed(
    raw_df: DataFrame,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    drop: Sequence[str] = DROPPED_COLUMNS,
) -> ProcessingReport:
    """Clean and append a delivery to ``processed/<table>``, recording its row counts in a JSON audit file."""
    folder = lake.processed(table)
    report = _write_cleaned(raw_df, drop, folder, "append")
    storage.write_text(
        raw_df.sparkSession,
        f"{folder}/added-{uuid.uuid4().hex}.json",
        json.dumps(asdict(report)),
    )
    return report


def read_processed(
    spark: SparkSession, lake: Lake, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Read the processed folder, inferring the schema from its Parquet files."""
    return spark.read.parquet(lake.processed(table), pathGlobFilter="*.parquet")


def _write_cleaned(
    raw_df: DataFrame, drop: Sequence[str], folder: str, mode: str
) -> ProcessingReport:
    observation = Observation()
    cleaned_df = clean_items(
        raw_df.observe(observation, *processing_report_aggregates()), drop
    )
    # A larger file would still be a single row group, which the load stage could not split across tasks.
    cleaned_df.write.option("maxRecordsPerFile", ROWS_PER_TASK // 2).parquet(
        folder, mode
    )
    report = ProcessingReport(**observation.get)
    log.info(
        "The date check removed %d rows; %d are in %s",
        report.removed_rows,
        report.kept_rows,
        folder,
    )
    return report
