"""Versioned tables. Each write creates a new version, and earlier versions remain readable."""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wastelens.sources import storage

_PREFIX = "version="
_COMPLETE = "_COMPLETE"
_NEWEST = "_NEWEST"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as one Parquet directory per version, where only committed versions are visible.

    Readers never see a partial write, and an interrupted job can safely retry the same version.
    Versions are never deleted.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str

    def latest(self, up_to: float = math.inf) -> int | None:
        """Return the latest committed version at or below ``up_to``, or None if there is none.

        A version hint file avoids listing the ever-growing directory, except for time travel or after an
        interrupted write.
        """
        version_hint = self._noted()
        if 0 <= version_hint <= up_to and self.has(version_hint):
            return version_hint
        entries = storage.list_folder(self.spark, self.folder)
        versions = (
            int(entry.removeprefix(_PREFIX))
            for entry in entries
            if entry.startswith(_PREFIX)
        )
        candidates = sorted(
            (version for version in versions if version <= up_to), reverse=True
        )
        return next(filter(self.has, candidates), None)

    def next(self) -> int:
        """Return the next version number."""
        latest_version = self.latest()
        return 0 if latest_version is None else latest_version + 1

    def has(self, version: int) -> bool:
        """Return whether ``version`` has a commit marker."""
        return storage.exists(self.spark, f"{self.path(version)}/{_COMPLETE}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. A table with no committed versions reads as empty."""
        if version is None:
            version = self.latest()
        elif not self.has(version):
            raise LookupError(f"{self.folder} has no complete version {version}")
        return self.read_together([] if version is None else [version])

    def read_together(self, versions: Iterable[int]) -> DataFrame:
        """Read multiple committed versions in a single scan."""
        return self.spark.read.schema(self.schema).parquet(*map(self.path, versions))

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write ``df`` as a version, defaulting to the next, and return the version number.

        Committed versions are immutable, so rewriting one is a no-op.
        """
        if version is None:
            version = self.next()
        if not self.has(version):
            writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
                *partition_by
            )
            writer.parquet(self.path(version), mode="overwrite")
            storage.write_text(
                self.spark,
                f"{self.folder}/{_NEWEST}",
                f"{max(version, self._noted())}\n",
            )
            storage.write_text(self.spark, f"{self.path(version)}/{_COMPLETE}", "")
        return version

    def path(self, version: int) -> str:
        """Return the directory of ``version``."""
        return f"{self.folder}/{_PREFIX}{version}"

    def _noted(self) -> int:
        """Read the version hint, or return -1 if the hint file is missing or being rewritten.

        The hint is the highest version a writer was about to commit, so it may still be uncommitted.
        """
        hint_path = f"{self.folder}/{_NEWEST}"
        try:
            text = (
                storage.read_text(self.spark, hint_path)
                if storage.exists(self.spark, hint_path)
                else ""
            )
        except Py4JJavaError:
            return -1
        return int(text) if text.endswith("\n") else -1


class ChangeLog:
    """A keyed merge-on-read table updated by streaming micro-batches.

    To avoid a full table rewrite per batch, each batch stores only its changed rows, and a full snapshot is written
    every ``snapshot_every`` batches. Reads union the latest snapshot with subsequent changes, then apply
    ``deduplicate`` to select the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        deduplicate: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 20,
    ) -> None:
        self.changes = VersionedTable(spark, f"{folder}/changes", schema)
        self._snapshots = VersionedTable(spark, f"{folder}/snapshots", schema)
        self._newest = deduplicate
        self._snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        """Return whether the batch's changes are committed."""
        return self.changes.has(batch_id)

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes idempotently. Batch IDs must be consecutive, starting at 0."""
        self.changes.write(changes_df, batch_id)
        if batch_id + 1 - self._snapshots.next() >= self._snapshot_every:
            self._snapshots.write(self.read(batch_id), batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of ``batch_id``, defaulting to the latest batch."""
        last_batch_id = self.changes.next() - 1 if batch_id is None else batch_id
        snapshot_version = self._snapshots.latest(up_to=last_batch_id)
        if snapshot_version is None:
            return self._newest(self.changes.read_together(range(last_batch_id + 1)))
        changes_df = self.changes.read_together(
            range(snapshot_version + 1, last_batch_id + 1)
        )
        return self._newest(
            self._snapshots.read(snapshot_version).unionByName(changes_df)
        )
