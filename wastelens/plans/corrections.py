"""Merging new, corrected and withdrawn items into the raw table and the warehouse table."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wastelens.operators import merge
from wastelens.operators.cleaning import clean_items
from wastelens.operators.layout import cluster_by
from wastelens.operators.lookup import filter_to_key_range
from wastelens.plans.land import read_landed_items
from wastelens.plans.load import attach_warehouse
from wastelens.plans.lock import sole_writer
from wastelens.plans.raw_table import RawTable
from wastelens.schemas import DAY
from wastelens.scratch import materialize
from wastelens.sources import storage
from wastelens.sources.catalog import DayTable
from wastelens.sources.lake import DEFAULT_TABLE, Lake, write_folder


class OutdatedWarehouseError(RuntimeError):
    """Raised when sheets have landed or expired since the warehouse table was loaded."""


@dataclass(frozen=True)
class CorrectionReport:
    """The raw table version that a merge wrote and the warehouse day partitions that it rewrote."""

    version: int
    updates_without_id: int
    touched_days: list[dt.date | None]


def apply_corrections(
    updates: DataFrame,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    update_warehouse: bool = False,
    compact: bool = False,
) -> CorrectionReport:
    """Merge updates into the ``RawTable`` as a new version, written as a full snapshot if ``compact`` is set.

    The latest update per id wins, including across calls, and updates without an id are quarantined. The version
    is committed after the warehouse is updated, so a run interrupted before then is repeated in full.
    """
    spark = updates.sparkSession
    raw_table = RawTable(spark, lake, table)
    with sole_writer(spark, lake, table):
        latest_df = raw_table.effective(updates)
        quarantine_path = (
            f"{lake.quarantine(table, 'without_id')}/version={raw_table.latest() + 1}"
        )
        num_quarantined = write_folder(
            merge.without_id(updates), quarantine_path, replace="everything"
        )
        days = []
        if update_warehouse:
            latest_df = materialize(latest_df)
            days = rewrite_touched_days(
                attach_warehouse(spark, lake, table), raw_table, latest_df
            )
        version = raw_table.add(latest_df)
        if compact:
            raw_table.compact(by_day=update_warehouse)
    return CorrectionReport(version, num_quarantined, days)


def correct_landed(
    updates: DataFrame, lake: Lake, table: str = DEFAULT_TABLE, compact: bool = False
) -> CorrectionReport:
    """Run ``apply_corrections`` on a warehouse table that was loaded from the landed items.

    The first call after a full load reinitializes the ``RawTable`` from those items and writes a marker file
    to that load's folder.
    """
    spark = updates.sparkSession
    warehouse = attach_warehouse(spark, lake, table)
    marker_path = f"{warehouse.load_folder()}/_TAKES_CORRECTIONS"
    with sole_writer(spark, lake, table):
        if not storage.exists(spark, marker_path):
            landed_df = read_landed_items(spark, lake, table)
            if clean_items(landed_df).count() != warehouse.read().count():
                raise OutdatedWarehouseError(
                    f"Process and load {table} first: its landed items have changed"
                )
            RawTable(spark, lake, table).start(landed_df, by_day=True)
            storage.write_text(spark, marker_path, "")
    return apply_corrections(
        updates, lake, table, update_warehouse=True, compact=compact
    )


def rewrite_touched_days(
    warehouse: DayTable, raw_table: RawTable, latest_df: DataFrame
) -> list[dt.date | None]:
    """Apply updates to a warehouse table that is in sync with ``raw_table``, and return the affected days.

    The warehouse has no ids, so any day partition that loses or gains an item is rebuilt from the merged raw rows.
    An item that changes day affects both partitions. Finding the days scans only ids and dates within the updated
    id range; full rows are read once, from the affected days only. The day count is bounded by the date range.
    """
    candidates_df = filter_to_key_range(raw_table.read(), latest_df, "id")
    changed_df = merge.superseded_items(candidates_df, latest_df).unionByName(
        merge.upserted_items(latest_df)
    )
    days = [
        row[DAY] for row in clean_items(changed_df).select(DAY).distinct().collect()
    ]
    if days:
        merged_df = clean_items(
            merge.merge_updates(raw_table.read(days=days), latest_df), drop=()
        )
        warehouse.replace_days(
            warehouse.stage_as_arranged(
                cluster_by(merged_df[warehouse.read().columns], [DAY])
            ),
            days,
        )
    return sorted(days, key=lambda day: day or dt.date.min)
