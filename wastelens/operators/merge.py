"""Merging full-row upserts and deletes (withdrawals) into a table of raw items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import top_rows
from wastelens.schemas import RAW_COLUMNS

# The most recently sent update takes precedence, with ties broken by the highest update id.
_PRECEDENCE = ("sent_at", "update_id")


def update_precedence() -> Column:
    """Return a sort key that is greater for the update that takes precedence."""
    return F.struct(*_PRECEDENCE)


def without_id(updates: DataFrame) -> DataFrame:
    """Return the updates with a null item id, which cannot be applied."""
    return updates.filter(F.col("id").isNull())


def latest_updates(updates: DataFrame, by: Sequence[str] = ("id",)) -> DataFrame:
    """Return the latest update for each item, including withdrawals. Resent updates are deduplicated."""
    newest_first = [F.desc(name) for name in _PRECEDENCE]
    return top_rows(updates.filter(F.col("id").isNotNull()), newest_first, 1, by).drop(
        "position"
    )


def filter_newer_updates(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Keep only the updates that are newer than every update already applied to the same item."""
    max_applied_df = applied_df.groupBy("id").agg(
        F.max(update_precedence()).alias("newest")
    )
    return (
        latest_df.join(max_applied_df, "id", "left")
        .filter(F.isnull("newest") | (update_precedence() > F.col("newest")))
        .drop("newest")
    )


def upserted_items(latest_df: DataFrame) -> DataFrame:
    """Return the raw rows to upsert from the latest updates."""
    return latest_df.filter(~F.col("withdrawn")).select(*RAW_COLUMNS)


def superseded_items(target_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the target rows that the latest updates replace or delete."""
    return lookup_join(
        target_df.select(*RAW_COLUMNS), latest_df.select("id"), ["id"], "left_semi"
    )


def merge_updates(target_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Merge the latest updates into the target. Each update replaces or deletes all rows with its id.

    Rows with a null id or no matching update are unchanged. The merge is idempotent.
    """
    unchanged_df = lookup_join(
        target_df.select(*RAW_COLUMNS), latest_df.select("id"), ["id"], "left_anti"
    )
    return unchanged_df.unionByName(upserted_items(latest_df))
