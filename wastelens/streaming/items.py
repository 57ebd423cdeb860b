"""Maintain the latest state of each item from a stream of out-of-order corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wastelens.operators.merge import latest_updates, without_id
from wastelens.schemas import UPDATE_SCHEMA
from wastelens.sources.lake import Lake
from wastelens.sources.versions import ChangeLog
from wastelens.streaming.runner import start


class LatestItems:
    """A persisted table holding the latest update for each item ID.

    Withdrawals are retained as tombstones, so a late-arriving older update cannot restore a withdrawn item.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: Lake,
        table: str = "latest_items",
        snapshot_every: int = 20,
    ):
        self._lake = lake
        self._table = table
        self._winners = ChangeLog(
            spark, lake.raw(table), UPDATE_SCHEMA, latest_updates, snapshot_every
        )

    def follow(
        self, updates_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of updates into the table."""
        writer = updates_df.writeStream.foreachBatch(self.merge)
        return start(
            updates_df.sparkSession,
            writer,
            self._lake.state(self._table, "merging"),
            trigger_interval,
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge one micro-batch and quarantine its updates with a null ID."""
        quarantine_path = self._lake.quarantine(self._table, "without_id")
        without_id(batch_df).write.parquet(
            f"{quarantine_path}/batch={batch_id}", mode="overwrite"
        )
        self._winners.write(latest_updates(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return the latest state of each item, excluding withdrawn items."""
        return self._winners.read().filter(~F.col("withdrawn")).drop("withdrawn")
