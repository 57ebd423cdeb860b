"""Streaming jobs on the update feed: message logging, date quality monitoring and late data routing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from wastelens.functions.dates import is_day, parse_day
from wastelens.operators.cleaning import both_dates_satisfy, passes_date_check
from wastelens.schemas import DAY, UPDATE_SCHEMA
from wastelens.sources.lake import Lake
from wastelens.sources.versions import ChangeLog
from wastelens.streaming.resends import deduplicate_updates
from wastelens.streaming.runner import make_latest_totals_selector, publish, start

# A window raises an alert if more than one in this many updates would fail the date check.
ALERT_RATE_DENOMINATOR = 10
# Updates sent more than this many days after their collection day are routed to backfill.
MAX_LIVE_DELAY_DAYS = 7

ROUTED_SCHEMA = StructType([*UPDATE_SCHEMA, StructField("delay_days", IntegerType())])


def log_updates(
    updates: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages and append them, unchanged, to the update log."""
    writer = (
        deduplicate_updates(updates)
        .writeStream.format("parquet")
        .option("path", lake.raw("update_log"))
    )
    return start(
        updates.sparkSession, writer, lake.state("update_log", "logging"), every
    )


def read_update_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the messages logged so far."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(lake.raw("update_log"))


def reject_windows_table(spark: SparkSession, lake: Lake) -> ChangeLog:
    """Return the table of the feed's date quality metrics per one-hour window, sliding every 15 minutes."""
    schema = "window_start timestamp_ntz, updates bigint, removed bigint, unreadable bigint, alert boolean"
    return ChangeLog(
        spark,
        lake.warehouse("reject_windows"),
        schema,
        make_latest_totals_selector("updates", by=["window_start"]),
    )


def monitor_rejects(
    updates: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep ``reject_windows_table`` up to date. Withdrawals have no dates and are excluded.

    ``removed`` counts the updates that would fail the date check, and ``unreadable`` counts those that would
    pass it but have a date that parses to null.
    """
    spark = updates.sparkSession
    validation_results = updates.filter(~F.col("withdrawn")).select(
        "update_id",
        "sent_at",
        passes_date_check().alias("kept"),
        both_dates_satisfy(is_day).alias("readable"),
    )
    window_metrics = (
        deduplicate_updates(validation_results)
        .groupBy(F.window("sent_at", "60 minutes", "15 minutes"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if(~F.col("kept")).alias("removed"),
            F.count_if(F.col("kept") & ~F.col("readable")).alias("unreadable"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "updates",
            "removed",
            "unreadable",
            (F.col("removed") * ALERT_RATE_DENOMINATOR > F.col("updates")).alias(
                "alert"
            ),
        )
    )
    table = reject_windows_table(spark, lake)
    writer = window_metrics.writeStream.outputMode("update").foreachBatch(
        partial(publish, table)
    )
    return start(spark, writer, lake.state("reject_windows", "counting"), every)


def get_route_paths(lake: Lake) -> dict[str, str]:
    """Return the output path for each route used by ``route_updates``."""
    return {
        "live": lake.raw("live_updates"),
        "backfill": lake.raw("backfill_updates"),
        "undated": lake.quarantine("routed_updates", "undated"),
    }


def route_updates(
    updates: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Route each update to exactly one folder, based on how long after its collection day it was sent.

    Lateness is based on event time rather than processing time, so routing is deterministic on replay.
    Withdrawals have no collection day and are excluded.
    """
    delay_days = F.datediff(F.to_date("sent_at"), parse_day(F.col(DAY)))
    route = F.when(F.isnull("delay_days"), "undated").when(
        F.col("delay_days") > MAX_LIVE_DELAY_DAYS, "backfill"
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for route_name, path in get_route_paths(lake).items():
                routed_df = batch_df.filter(route.otherwise("live") == route_name)
                routed_df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")
        finally:
            batch_df.unpersist()

    updates_with_delay = deduplicate_updates(
        updates.filter(~F.col("withdrawn"))
    ).withColumn("delay_days", delay_days)
    writer = updates_with_delay.writeStream.foreachBatch(route_batch)
    return start(
        updates.sparkSession, writer, lake.state("routed_updates", "routing"), every
    )


def summarize_routing(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the live and backfill update counts and the maximum delay per collection day."""
    route_paths = get_route_paths(lake)
    live_df, backfill_df = (
        spark.read.schema(ROUTED_SCHEMA)
        .parquet(route_paths[route_name])
        .withColumn("route", F.lit(route_name))
        for route_name in ("live", "backfill")
    )
    return (
        live_df.unionByName(backfill_df)
        .groupBy(parse_day(F.col(DAY)).alias(DAY))
        .agg(
            F.count_if(F.col("route") == "live").alias("on_time_updates"),
            F.count_if(F.col("route") == "backfill").alias("late_updates"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )
