"""Compaction of the small files that appends leave in a warehouse table's day partitions."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Window
from pyspark.sql import functions as F

from wastelens.functions.dates import is_in_days
from wastelens.operators.lookup import lookup_join
from wastelens.schemas import DAY
from wastelens.scratch import materialize
from wastelens.sources.catalog import FILE, PLACE_IN_FILE, DayTable

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class CompactionReport:
    """The day partitions rewritten by a compaction run."""

    rewritten_days: list[dt.date | None]


def compact_days(
    table: DayTable, rows_per_file: int = ROWS_PER_FILE
) -> CompactionReport:
    """Compact each day partition into the fewest files that ``rows_per_file`` allows, skipping those already compact.

    The new files are committed together once all are written, so an interrupted run changes nothing.
    """
    files_df = materialize(
        table.read_with_files().groupBy(DAY, FILE).agg(F.count("*").alias("rows"))
    )
    is_compact = (F.count("*") == F.ceil(F.sum("rows") / rows_per_file)) & (
        F.max("rows") <= rows_per_file
    )
    days = [
        day
        for day, compact in files_df.groupBy(DAY).agg(is_compact).orderBy(DAY).collect()
        if not compact
    ]
    if days:
        # File offset plus row index numbers the rows in a day, so a large day is split without moving it to one task.
        file_offset = F.sum("rows").over(Window.partitionBy(DAY).orderBy(FILE)) - F.col(
            "rows"
        )
        offsets_df = files_df.filter(is_in_days(DAY, days)).select(
            FILE, file_offset.alias("_shift")
        )
        df = lookup_join(
            table.read_with_files().filter(is_in_days(DAY, days)), offsets_df, [FILE]
        )
        target_file = F.floor((F.col("_shift") + F.col(PLACE_IN_FILE)) / rows_per_file)
        compacted_df = df.repartition(F.col(DAY), target_file).drop(
            FILE, PLACE_IN_FILE, "_shift"
        )
        table.replace_days(table.stage_as_arranged(compacted_df, rows_per_file), days)
    return CompactionReport(days)
