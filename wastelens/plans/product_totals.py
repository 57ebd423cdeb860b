"""Incrementally maintain item counts per product from daily corrections.

A narrow ledger records each id's deltas to the product counts. An update appends a reversal of its id's
current balance plus an entry for its new row, and the sum of those deltas is added to the totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import is_early, sum_columns
from wastelens.operators.cleaning import clean_items
from wastelens.operators.layout import cluster_by
from wastelens.operators.lookup import lookup_join, filter_to_key_range
from wastelens.operators.merge import latest_updates, update_precedence
from wastelens.plans.lock import sole_writer
from wastelens.scratch import materialize
from wastelens.sources.lake import Lake
from wastelens.sources.versions import VersionedTable

INITIAL_VERSION = 0

_COUNTS = ("items", "early_items")
_TOTALS_SCHEMA = "food_detail string, items bigint, early_items bigint"
# Identifies the update that produced a ledger entry; null for the initial load.
_CAUSE_TYPE = "struct<sent_at: timestamp_ntz, update_id: bigint>"
_LEDGER_SCHEMA = f"id bigint, cause {_CAUSE_TYPE}, {_TOTALS_SCHEMA}, version int"


class ProductTotals:
    """Aggregate table of ``food_detail``, ``items`` and ``early_items``, with one version per day of updates."""

    def __init__(
        self, spark: SparkSession, lake: Lake, table: str = "product_totals"
    ) -> None:
        self._spark = spark
        self._lake = lake
        self._table = table
        self._ledger = lake.state(table, "ledger")
        self.versions = VersionedTable(spark, lake.warehouse(table), _TOTALS_SCHEMA)

    def open(self, raw_df: DataFrame) -> None:
        """Initialize the ledger and totals from a full count of the raw items."""
        with sole_writer(self._spark, self._lake, self._table):
            if self.versions.latest() is not None:
                raise ValueError(f"{self._table} has been opened before")
            entries = _to_ledger_entries(
                raw_df.withColumn("cause", F.lit(None).cast(_CAUSE_TYPE))
            )
            self._book(entries.withColumn("version", F.lit(INITIAL_VERSION)))
            self.versions.write(
                _sum_ledger_entries(self._entries(INITIAL_VERSION)), INITIAL_VERSION
            )

    def apply(self, updates: DataFrame) -> range:
        """Apply updates in daily batches ordered by ``sent_at``, and return the versions written.

        An update is ignored unless it is newer than the last one applied to its id. Reapplying a day is
        therefore idempotent, and late-arriving updates can be passed in a later call.
        """
        with sole_writer(self._spark, self._lake, self._table):
            current_version = self.versions.latest()
            if current_version is None:
                raise ValueError(
                    f"{self._table} has to be opened before it takes updates"
                )
            deltas = materialize(
                _ledger_deltas(updates, self._entries(current_version))
            )
            day = F.unix_date(F.to_date("cause.sent_at"))
            days = deltas.agg(F.sort_array(F.collect_set(day))).first()[0]
            versions = range(current_version + 1, current_version + 1 + len(days))
            if versions:
                version = current_version + F.array_position(F.lit(days), day).cast(
                    "int"
                )
                self._publish(deltas.withColumn("version", version), versions)
            return versions

    def _publish(self, deltas: DataFrame, versions: range) -> None:
        """Write all deltas to the ledger at once. A day's entries take effect once its totals are written."""
        self._book(cluster_by(deltas, ["version"]))
        for version in versions:
            delta = (
                self._entries(version)
                .filter(F.col("version") == version)
                .select("food_detail", *_COUNTS)
            )
            self.versions.write(
                _sum_ledger_entries(self.versions.read(version - 1).unionByName(delta)),
                version,
            )

    def _book(self, entries: DataFrame) -> None:
        writer = entries.sortWithinPartitions("version", "id").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._ledger, mode="overwrite", partitionBy="version")

    def _entries(self, max_version: int) -> DataFrame:
        ledger = self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger)
        return ledger.filter(F.col("version") <= max_version)


def _to_ledger_entries(raw_df: DataFrame) -> DataFrame:
    """Return one ledger entry for each raw row that passes the date check."""
    return clean_items(raw_df, drop=()).select(
        "id",
        "cause",
        "food_detail",
        F.lit(1).cast("long").alias("items"),
        F.when(is_early(), 1).otherwise(0).cast("long").alias("early_items"),
    )


def _ledger_deltas(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute ledger entries for the latest update per id and day. Only updated ids are processed."""
    daily_updates = latest_updates(
        updates.withColumn("day", F.to_date("sent_at")), by=["id", "day"]
    )
    daily_updates = materialize(daily_updates.withColumn("cause", update_precedence()))
    balances = materialize(
        lookup_join(
            filter_to_key_range(ledger, daily_updates, "id"),
            daily_updates.select("id"),
            ["id"],
            "left_semi",
        )
        .groupBy("id", "food_detail")
        .agg(*sum_columns(*_COUNTS), F.max("cause").alias("booked"))
    )
    last_applied = balances.groupBy("id").agg(F.max("booked").alias("booked"))
    id_window = Window.partitionBy("id").orderBy("day")
    new_updates = materialize(
        daily_updates.join(last_applied, "id", "left")
        .filter(F.isnull("booked") | (F.col("cause") > F.col("booked")))
        .withColumns(
            {
                "turn": F.row_number().over(id_window),
                "successor": F.lead("cause").over(id_window),
            }
        )
    )
    upserts = new_updates.filter(~F.col("withdrawn"))
    superseded = upserts.filter(F.isnotnull("successor")).withColumn(
        "cause", F.col("successor")
    )
    first_updates = new_updates.filter(F.col("turn") == 1).select("id", "cause")
    old_balances = lookup_join(balances.drop("booked"), first_updates, ["id"], "inner")
    reversals = old_balances.unionByName(_to_ledger_entries(superseded)).withColumns(
        {c: -F.col(c) for c in _COUNTS}
    )
    # Record every update, even if it changes no counts, so that an older update cannot be applied after it.
    markers = new_updates.select("id", "cause")
    return (
        _to_ledger_entries(upserts)
        .unionByName(reversals)
        .unionByName(markers, allowMissingColumns=True)
    )


def _sum_ledger_entries(entries: DataFrame) -> DataFrame:
    totals = (
        entries.filter(F.isnotnull("food_detail"))
        .groupBy("food_detail")
        .agg(*sum_columns(*_COUNTS))
    )
    return totals.filter(F.col("items") > 0)
