"""Expire landed deliveries that have reached the end of the retention period."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wastelens.functions.dates import timestamp_ntz_literal
from wastelens.plans import land
from wastelens.plans.lock import sole_writer
from wastelens.sources.lake import DEFAULT_TABLE, Lake

log = logging.getLogger(__name__)

RETENTION_DAYS = 30


@dataclass(frozen=True)
class RetentionReport:
    """Counts of rows expired by a run and of rows retained because they have no received date.

    No job reads data received before ``first_kept_day``.
    """

    expired_rows: int
    undated_rows: int
    first_kept_day: dt.date


def age_in_days(received_at: Column, now: dt.datetime) -> Column:
    """Return the number of whole 24-hour periods from ``received_at`` to ``now``."""
    return F.extract(F.lit("day"), timestamp_ntz_literal(now) - received_at)


def expire_deliveries(
    spark: SparkSession,
    lake: Lake,
    now: dt.datetime,
    table: str = DEFAULT_TABLE,
    keep_days: int = RETENTION_DAYS,
) -> RetentionReport:
    """Soft-delete the sheets and archives in ``raw/<table>`` received at least ``keep_days`` before ``now``.

    Dates within the records are ignored. The cutoff is recorded in the directory, and all subsequent reads
    filter out the expired rows. No files are deleted, so an incorrect ``now`` causes no data loss;
    reclaiming space is left to the storage lifecycle policy.
    """
    if keep_days < 1:
        raise ValueError(f"keep_days must be at least 1, not {keep_days}")
    cutoff = now - dt.timedelta(days=keep_days)
    day = F.col(land.RECEIVED_DAY)
    with sole_writer(spark, lake, table):
        candidates = land.read_landed_sheets(spark, lake, table).filter(
            day.isNull() | (day <= cutoff.date())
        )
        counts = F.count_if(
            F.col("received_at") <= timestamp_ntz_literal(cutoff)
        ), F.count_if(day.isNull())
        expired_count, undated_count = candidates.agg(*counts).first()
        if expired_count:
            land.record_expiry(spark, lake.raw(table), cutoff)
    if undated_count:
        log.warning(
            "%d rows in %s have no day of receipt and never expire",
            undated_count,
            lake.raw(table),
        )
    return RetentionReport(expired_count, undated_count, cutoff.date())
