"""Versioned raw table that supports merging corrections."""

import datetime as dt
from collections.abc import Collection
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wastelens.functions.dates import is_in_days, parse_day
from wastelens.operators import merge
from wastelens.operators.layout import cluster_by
from wastelens.schemas import DAY, RAW_SCHEMA, UPDATE_SCHEMA
from wastelens.sources.lake import DEFAULT_TABLE, Lake
from wastelens.sources.versions import VersionedTable

_PARSED_DAY = "parsed_day"
_SNAPSHOT_SCHEMA = StructType([*RAW_SCHEMA, StructField(_PARSED_DAY, DateType())])
_UPDATE_MARKER_SCHEMA = StructType(
    [UPDATE_SCHEMA[name] for name in ("id", "sent_at", "update_id")]
)


class RawTable:
    """Merge-on-read table of raw items in which every version remains readable.

    To avoid a full table rewrite on every merge, a merge stores only the effective updates, and readers apply
    them on top of the latest full snapshot. ``compact`` writes a new snapshot.
    With ``by_day``, a snapshot is partitioned like the warehouse table, which enables partition pruning by day.
    """

    def __init__(
        self, spark: SparkSession, lake: Lake, table: str = DEFAULT_TABLE
    ) -> None:
        self.folder = lake.raw(f"{table}_versions")
        self._snapshots = VersionedTable(
            spark, f"{self.folder}/snapshots", _SNAPSHOT_SCHEMA
        )
        self._changes = VersionedTable(spark, f"{self.folder}/changes", UPDATE_SCHEMA)
        self._marks = VersionedTable(
            spark, f"{self.folder}/marks", _UPDATE_MARKER_SCHEMA
        )

    def latest(self) -> int:
        """Return the latest version number."""
        next_version = self._next()
        if not next_version:
            raise LookupError(f"{self.folder} has no version yet")
        return next_version - 1

    def start(self, items: DataFrame, by_day: bool = False) -> int:
        """Write ``items`` as a full snapshot at the next version, independent of previously merged updates."""
        return self._take_snapshot(items, self._next(), by_day)

    def effective(self, updates: DataFrame) -> DataFrame:
        """Return the latest update per item, unless it or a newer one has already been merged."""
        latest_updates = merge.latest_updates(updates)
        markers = self._merged()
        return (
            latest_updates
            if markers is None
            else merge.filter_newer_updates(latest_updates, markers)
        )

    def add(self, effective_updates: DataFrame) -> int:
        """Commit the output of ``effective`` as the next version and return its version number."""
        return self._changes.write(effective_updates, self.latest() + 1)

    def compact(self, by_day: bool = False) -> None:
        """Snapshot the latest version so that reads need no join, and checkpoint the merged update markers."""
        if self._changes.has(self.latest()) and self._changes.has(self.latest() - 1):
            self._marks.write(merge.latest_updates(self._merged()), self.latest())
        self._take_snapshot(self.read(), self.latest(), by_day)

    def read(
        self, version: int | None = None, days: Collection[dt.date | None] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally filtered to items collected on ``days``."""
        version = self.latest() if version is None else self._checked(version)
        base_version = self._snapshots.latest(up_to=version)
        day_filter = F.lit(True) if days is None else is_in_days(_PARSED_DAY, days)
        items = self._snapshots.read(base_version).filter(day_filter)
        if base_version < version:
            items = _with_day(
                merge.merge_updates(items, self._winners(base_version, version))
            ).filter(day_filter)
        return items.drop(_PARSED_DAY)

    def touched_between(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows that may differ between two versions, skipping items with no updates where possible."""
        if old_version >= new_version or not all(
            map(self._changes.has, range(old_version + 1, new_version + 1))
        ):
            return self.read(old_version), self.read(new_version)
        latest_updates = self._winners(old_version, new_version)
        return merge.superseded_items(
            self.read(old_version), latest_updates
        ), merge.upserted_items(latest_updates)

    def _merged(self) -> DataFrame | None:
        """Return markers of updates merged since the last ``start``: the latest checkpoint plus later merges."""
        versions = list(
            takewhile(
                self._changes.has, range(self.latest(), self._marks.next() - 1, -1)
            )
        )
        marker_dfs = (
            [self._changes.read_together(versions).select(*_UPDATE_MARKER_SCHEMA.names)]
            if versions
            else []
        )
        if self._marks.has(self.latest() - len(versions)):
            marker_dfs.append(self._marks.read())
        return reduce(DataFrame.unionByName, marker_dfs) if marker_dfs else None

    def _take_snapshot(self, items: DataFrame, version: int, by_day: bool) -> int:
        if not by_day:
            return self._snapshots.write(_with_day(items), version)
        # Sort by id so that looking up an id's day can skip data using Parquet min/max statistics.
        sorted_df = cluster_by(_with_day(items), [_PARSED_DAY]).sortWithinPartitions(
            _PARSED_DAY, "id"
        )
        return self._snapshots.write(sorted_df, version, [_PARSED_DAY])

    def _winners(self, base_version: int, max_version: int) -> DataFrame:
        changes = self._changes.read_together(range(base_version + 1, max_version + 1))
        return (
            changes
            if max_version == base_version + 1
            else merge.latest_updates(changes)
        )

    def _next(self) -> int:
        return max(self._snapshots.next(), self._changes.next())

    def _checked(self, version: int) -> int:
        if not 0 <= version <= self.latest():
            raise LookupError(f"{self.folder} has no version {version}")
        return version


def _with_day(items: DataFrame) -> DataFrame:
    return items.withColumn(_PARSED_DAY, parse_day(F.col(DAY)))
