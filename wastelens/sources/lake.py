"""Data lake directory layout and Parquet write helpers."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wastelens.scratch import new_folder

DEFAULT_TABLE = "food_waste"

ReplaceMode = Literal["nothing", "partitions", "everything"]


@dataclass(frozen=True)
class Lake:
    """A data lake root with one zone per pipeline stage, and the catalog database for its tables.

    Jobs write only to ``<root>/<zone>/<name>``. Names are validated so that a path cannot resolve to an entire
    zone or escape the lake root.
    """

    root: str
    database: str = "default"
    raw_folder: str = "raw"
    processed_folder: str = "processed"

    @staticmethod
    def scratch(spark: SparkSession) -> "Lake":
        """Return an empty, isolated lake under the session's checkpoint directory."""
        return Lake(new_folder(spark, "lake"), database=f"wastelens_{uuid.uuid4().hex}")

    def raw(self, name: str) -> str:
        """Return the raw zone path for items as delivered."""
        return self._folder(self.raw_folder, name)

    def processed(self, name: str) -> str:
        """Return the processed zone path for cleaned items."""
        return self._folder(self.processed_folder, name)

    def warehouse(self, name: str) -> str:
        """Return the warehouse path for a table that serves dashboards."""
        return self._folder("warehouse", name)

    def quarantine(self, name: str, reason: str) -> str:
        """Return the quarantine path for records rejected while loading ``name``."""
        return self._folder("quarantine", name, reason)

    def state(self, name: str, component: str) -> str:
        """Return the path for job state persisted between runs: progress, locks and streaming checkpoints."""
        return self._folder("state", name, component)

    def table_name(self, table: str) -> str:
        """Validate the identifiers and return the fully qualified table name."""
        for identifier in (self.database, table):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(
                    f"A table or database name takes letters, digits and _ only: {identifier!r}"
                )
        return f"`{self.database}`.`{table}`"

    def _folder(self, *segments: str) -> str:
        for segment in segments:
            if segment in ("", ".", "..") or "/" in segment:
                raise ValueError(f"Not a plain folder name: {segment!r}")
        return "/".join((self.root.rstrip("/"), *segments))


def write_folder(
    df: DataFrame,
    path: str,
    replace: ReplaceMode = "nothing",
    partition_by: Sequence[str] = (),
) -> int:
    """Write ``df`` as Parquet without a shuffle and return the row count.

    By default, the write fails if ``path`` exists. Set ``replace`` to ``everything`` for a full overwrite, or to
    ``partitions`` for a dynamic partition overwrite.
    """
    observation = Observation()
    (
        df.observe(observation, F.count("*").alias("rows"))
        .write.mode("errorifexists" if replace == "nothing" else "overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if replace == "partitions" else "static"
        )
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return observation.get["rows"]


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
