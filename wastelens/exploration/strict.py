"""Strict cleaning for exploration. Allows whitespace around dates, but never coerces an invalid date to null."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.dates import is_day, to_stripped_string
from wastelens.operators.cleaning import both_dates_satisfy, passes_trimmed_date_check
from wastelens.schemas import DATE_COLUMNS
from wastelens.sources.lake import write_folder

log = logging.getLogger(__name__)


def has_valid_dates() -> Column:
    """Check that both date columns hold valid ``yyyy-MM-dd`` dates after trimming whitespace."""
    return both_dates_satisfy(lambda value: is_day(to_stripped_string(value)))


def parse_valid_items(raw: DataFrame) -> DataFrame:
    """Keep rows where both dates are valid and cast the dates to midnight timestamps. Other columns are unchanged."""
    return _dates_to_timestamps(raw.filter(has_valid_dates()))


def clean_strictly(raw: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Keep the rows whose trimmed dates have ten characters, and parse those dates.

    A ten-character value that is not a valid date fails the job. If ``quarantine`` is the path of a new folder,
    such rows are written there unchanged instead.
    """
    if quarantine is not None:
        if n_quarantined := write_folder(
            raw.filter(passes_trimmed_date_check() & ~has_valid_dates()), quarantine
        ):
            log.warning(
                "%d rows with an impossible day are in %s", n_quarantined, quarantine
            )
        return parse_valid_items(raw)
    date_strings = (F.col(name).cast("string") for name in DATE_COLUMNS)
    parse_error = F.raise_error(
        F.format_string("Not a pair of yyyy-MM-dd days: '%s' and '%s'", *date_strings)
    )
    # Raise inside the filter so that validation still runs when both date columns are pruned downstream.
    condition = F.when(has_valid_dates(), True).when(
        passes_trimmed_date_check(), parse_error
    )
    return _dates_to_timestamps(raw.filter(condition))


def _dates_to_timestamps(df: DataFrame) -> DataFrame:
    """Cast already validated date columns to midnight timestamps."""
    casts = {
        name: to_stripped_string(F.col(name)).try_cast("date").cast("timestamp_ntz")
        for name in DATE_COLUMNS
    }
    return df.withColumns(casts)
