"""Materialize reports as catalog tables, so that loading the dashboard does not scan the warehouse."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wastelens.plans.load import read_warehouse
from wastelens.plans.lock import sole_writer
from wastelens.reports import headlines, places, products, retailers, timing, trends
from wastelens.sources.catalog import ExternalTable
from wastelens.sources.lake import DEFAULT_TABLE, Lake
from wastelens.sources.versions import VersionedTable

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "findings": headlines.findings,
    "top_products": products.top_products,
    "food_type_shares": headlines.food_type_shares,
    "mean_prices": headlines.mean_prices,
    "timing_shares": timing.timing_shares,
    "days_left": timing.days_left_histogram,
    "daily_trend": trends.daily_trend,
    "filter_totals": headlines.filter_totals,
    "scorecards": retailers.scorecards,
    "map_cells": places.map_cells,
}


@dataclass(frozen=True)
class PublishingReport:
    """The current storage location of each published table."""

    tables: dict[str, str]


def publish_reports(
    spark: SparkSession,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    report_names: Iterable[str] = tuple(REPORTS),
) -> PublishingReport:
    """Compute the given reports from the warehouse table and publish each as ``<table>_<name>``.

    Each report is written to a new directory before its table location is updated, so the dashboard serves the
    previous version during the write. The writer lock blocks loads throughout, keeping the reports consistent.
    """
    locations = {}
    with sole_writer(spark, lake, table):
        items = read_warehouse(spark, lake, table)
        for name in report_names:
            report_df, report_table = REPORTS[name](items), f"{table}_{name}"
            versions = VersionedTable(
                spark, lake.warehouse(report_table), report_df.schema
            )
            locations[report_table] = versions.path(versions.write(report_df))
            ExternalTable(spark, lake, report_table, locations[report_table]).register()
    return PublishingReport(locations)
