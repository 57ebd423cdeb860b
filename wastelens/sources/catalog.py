"""Catalog tables backed by data lake directories."""

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wastelens.operators.layout import cluster_by, cluster_evenly, small_splits
from wastelens.schemas import DAY
from wastelens.sources import storage
from wastelens.sources.lake import Lake

FILE, PLACE_IN_FILE = "_file", "_place_in_file"

_STREAM_LOG = "_spark_metadata"
_LAYOUTS = "_layouts"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VIEW_COMMENT = "The current version of a wastelens table"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class _FolderTable:
    spark: SparkSession
    lake: Lake
    table: str
    folder: str

    @property
    def name(self) -> str:
        """The fully qualified table name."""
        return self.lake.table_name(self.table)

    @property
    def location(self) -> str:
        """The fully qualified table location, as recorded in the catalog."""
        return storage.absolute_path(self.spark, self.folder)

    def read(self) -> DataFrame:
        """Refresh Spark's cached file listing and read the table."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _is_own_view(self) -> bool:
        catalog = self.spark.catalog
        return (
            catalog.tableExists(self.name)
            and catalog.getTable(self.name).description == _VIEW_COMMENT
        )

    def _clear_name(self) -> None:
        """Create the database if needed and drop any existing external table with this name."""
        name = self.name
        root = _quote_sql_string(storage.absolute_path(self.spark, self.lake.root))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.lake.database}` LOCATION {root}"
        )
        if self.spark.catalog.tableExists(name):
            # Dropping a managed table would delete data files that we do not own.
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} exists and is not a table over a folder of the lake"
                )
            self.spark.sql(f"DROP TABLE {name}")


class ExternalTable(_FolderTable):
    """An external table over a directory's ``*.parquet`` files, including files added later."""

    def register(self) -> None:
        """Register the table with the schema inferred from its files. No data is copied."""
        self._clear_name()
        self.spark.catalog.createTable(
            self.name, self.location, "parquet", pathGlobFilter="*.parquet"
        )


@dataclass(frozen=True)
class StagedRows:
    """Metadata for an uncommitted write to the subdirectory ``name`` of a ``DayTable``."""

    name: str
    columns: str
    days: list[str]
    rows: int


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one version of a ``DayTable``.

    ``load`` is the subdirectory of the last full load, and ``days`` maps each partition value to its subdirectory.
    """

    version: int
    columns: str
    load: str
    days: dict[str, str]


class DayTable(_FolderTable):
    """A Parquet table partitioned by collection date. Null dates go to the default partition.

    Replacing rows never overwrites files. Data is staged in a new subdirectory, which the partitions of the next
    table version, ``<table>_v<n>``, point to. The table name is a view that is then swapped atomically, so readers
    see either the old or the new version in full and never a failed write.
    """

    def define(self, schema_ddl: str) -> None:
        """Register the table without adding partitions. This suffices for a streaming sink with a metadata log."""
        self._clear_name()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_ddl}) USING parquet "
            f"PARTITIONED BY ({DAY}) LOCATION {_quote_sql_string(self.location)}"
        )

    def attach(self) -> None:
        """Register the table from storage if it is missing from the catalog."""
        if self.spark.catalog.tableExists(self.name):
            return
        if storage.exists(self.spark, f"{self.folder}/{_STREAM_LOG}"):
            self.define(self.spark.read.parquet(self.folder).schema.toDDL())
        else:
            self._switch_to(self._layout())

    def current(self) -> "DayTable":
        """Return the partitioned table backing the current version."""
        return self._version(self._layout().version)

    def load_folder(self) -> str:
        """Return the directory written by the last full load."""
        return f"{self.folder}/{self._layout().load}"

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's source file path and row index within that file."""
        metadata_columns = {
            FILE: F.col("_metadata.file_path"),
            PLACE_IN_FILE: F.col("_metadata.row_index"),
        }
        return self.current().read().withColumns(metadata_columns)

    def replace_all(self, data: DataFrame | StagedRows) -> int:
        """Replace the table's contents with ``data`` and return the row count."""
        staged = data if isinstance(data, StagedRows) else self.stage(data)
        self._commit(
            staged.columns, staged.name, dict.fromkeys(staged.days, staged.name)
        )
        return staged.rows

    def replace_days(
        self, staged: StagedRows, stale_days: Iterable[dt.date | None]
    ) -> None:
        """Commit the staged partitions and drop any ``stale_days`` without staged rows. Keep all other partitions."""
        manifest = self._layout()
        stale_partitions = set(map(_partition_value, stale_days))
        retained_partitions = {
            day: subdir
            for day, subdir in manifest.days.items()
            if day not in stale_partitions
        }
        self._commit(
            manifest.columns,
            manifest.load,
            retained_partitions | dict.fromkeys(staged.days, staged.name),
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files in their date partitions."""
        manifest = self._layout()
        new_days = {
            _partition_value(day) for (day,) in df.select(DAY).distinct().collect()
        } - manifest.days.keys()
        if new_days:
            self._commit(
                manifest.columns,
                manifest.load,
                manifest.days | dict.fromkeys(new_days, _new_write_folder_name()),
            )
        target = self.current()
        cluster_by(df.select(target.read().columns), [DAY]).write.insertInto(
            target.name
        )

    def stage(self, df: DataFrame) -> StagedRows:
        """Write ``df`` without committing. Skewed partitions are split across tasks; small ones get a single file."""
        with small_splits(df.sparkSession):
            return self.stage_as_arranged(cluster_evenly(df, [DAY]))

    def stage_as_arranged(
        self, df: DataFrame, max_records_per_file: int = 0
    ) -> StagedRows:
        """Stage ``df`` without repartitioning, optionally limiting the number of records per file."""
        subdir = _new_write_folder_name()
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.option(
            "maxRecordsPerFile", max_records_per_file
        )
        writer.parquet(f"{self.folder}/{subdir}", partitionBy=DAY)
        entries = storage.list_folder(self.spark, f"{self.folder}/{subdir}")
        days = [
            entry.removeprefix(f"{DAY}=")
            for entry in entries
            if entry.startswith(f"{DAY}=")
        ]
        return StagedRows(
            subdir, df.schema.toNullable().toDDL(), days, observation.get["rows"]
        )

    def unused_folders(self) -> list[str]:
        """List subdirectories orphaned by superseded or failed writes. They can be deleted while no job is running."""
        manifest = self._layout()
        orphans = storage.list_folder(self.spark, self.folder).keys() - {
            _LAYOUTS,
            manifest.load,
            *manifest.days.values(),
        }
        return [f"{self.folder}/{subdir}" for subdir in sorted(orphans)]

    def _commit(
        self, schema_ddl: str, load_dir: str, partition_dirs: dict[str, str]
    ) -> None:
        """Write the next manifest, which is the source of truth for new sessions, then update the catalog."""
        manifest = _Manifest(
            max(self._versions(), default=0) + 1, schema_ddl, load_dir, partition_dirs
        )
        storage.write_text(
            self.spark,
            f"{self.folder}/{_LAYOUTS}/{manifest.version}",
            json.dumps(asdict(manifest)),
        )
        self._switch_to(manifest)

    def _switch_to(self, manifest: _Manifest) -> None:
        target = self._version(manifest.version)
        target.define(manifest.columns)
        root = self.location
        partition_specs = [
            f"PARTITION ({DAY} = {'NULL' if day == _NULL_PARTITION else _quote_sql_string(day)}) "
            f"LOCATION {_quote_sql_string(f'{root}/{subdir}/{DAY}={day}')}"
            for day, subdir in manifest.days.items()
        ]
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {target.name} ADD {' '.join(partition_specs)}")
        if self._is_own_view():
            self.spark.sql(f"ALTER VIEW {self.name} AS TABLE {target.name}")
        else:
            self._clear_name()
            self.spark.sql(
                f"CREATE VIEW {self.name} COMMENT {_quote_sql_string(_VIEW_COMMENT)} AS TABLE {target.name}"
            )
        # Keep the previous version registered for readers that resolved the view just before the swap.
        if manifest.version > 2:
            self._version(manifest.version - 2)._clear_name()

    def _version(self, version: int) -> "DayTable":
        return replace(self, table=f"{self.table}_v{version}")

    def _versions(self) -> list[int]:
        return sorted(
            map(int, storage.list_folder(self.spark, f"{self.folder}/{_LAYOUTS}")),
            reverse=True,
        )

    def _layout(self) -> _Manifest:
        """Return the latest manifest, skipping partially written ones."""
        for version in self._versions():
            try:
                return _Manifest(
                    **json.loads(
                        storage.read_text(
                            self.spark, f"{self.folder}/{_LAYOUTS}/{version}"
                        )
                    )
                )
            except json.JSONDecodeError:
                continue
        raise LookupError(f"{self.folder} holds no finished load")


def _new_write_folder_name() -> str:
    return f"write-{uuid.uuid4().hex}"


def _partition_value(day: dt.date | None) -> str:
    return _NULL_PARTITION if day is None else day.isoformat()
