"""Streaming ingestion that cleans raw items and appends them to a day-partitioned warehouse table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wastelens.operators.cleaning import clean_items
from wastelens.operators.layout import cluster_by
from wastelens.plans.load import warehouse_table
from wastelens.plans.process import ProcessingReport, processing_report_aggregates
from wastelens.schemas import DAY
from wastelens.sources.lake import Lake
from wastelens.sources.versions import VersionedTable
from wastelens.streaming.runner import publish, start

LIVE_TABLE = "food_waste_live"


def start_ingestion_streams(
    raw: DataFrame, lake: Lake, table: str = LIVE_TABLE, every: str | None = None
) -> list[StreamingQuery]:
    """Start two queries: one appends the cleaned items, the other counts rows kept and removed by the date check.

    The first query owns the table's folder, and its file sink metadata log hides the output of failed batches. The
    second reads only the two date columns, and unlike progress metrics, its counts persist across restarts.
    """
    spark = raw.sparkSession
    items = clean_items(raw)
    target = warehouse_table(spark, lake, table)
    target.define(items.schema.toNullable().toDDL())
    items_writer = cluster_by(items, [DAY]).writeStream.format("parquet")
    items_writer = items_writer.partitionBy(DAY).option("path", target.folder)
    counts_writer = raw.agg(*processing_report_aggregates()).writeStream.outputMode(
        "complete"
    )
    counts_writer = counts_writer.foreachBatch(
        partial(publish, _row_counts_table(spark, lake, table))
    )
    return [
        start(spark, items_writer, lake.state(table, "loading"), every),
        start(spark, counts_writer, lake.state(table, "counting"), every),
    ]


def get_ingestion_report(
    spark: SparkSession, lake: Lake, table: str = LIVE_TABLE
) -> ProcessingReport:
    """Return the cumulative counts of rows kept and removed since the stream first started."""
    return ProcessingReport(
        *(_row_counts_table(spark, lake, table).read().first() or (0, 0))
    )


def _row_counts_table(spark: SparkSession, lake: Lake, table: str) -> VersionedTable:
    return VersionedTable(
        spark, lake.state(table, "counts"), "kept_rows bigint, removed_rows bigint"
    )
