"""Full refresh pipeline: land, process and load, with each stage reading the previous stage's output."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wastelens.plans.land import LandingReport, land
from wastelens.plans.load import LoadReport, load_warehouse
from wastelens.plans.lock import sole_writer
from wastelens.plans.process import ProcessingReport, process_landed
from wastelens.sources import storage
from wastelens.sources.lake import DEFAULT_TABLE, Lake
from wastelens.sources.sheets import Sheets

log = logging.getLogger(__name__)

StageReport = LandingReport | ProcessingReport | LoadReport
Stage = Callable[[], StageReport]


@dataclass(frozen=True)
class RefreshReport:
    """Counts from all three stages. Landed rows equal removed rows plus loaded rows."""

    landed_rows: int
    malformed_rows: int
    refused_files: int
    kept_rows: int
    removed_rows: int
    loaded_rows: int


def refresh(
    spark: SparkSession,
    source: Sheets | DataFrame,
    lake: Lake,
    table: str = DEFAULT_TABLE,
    run_id: str | None = None,
) -> RefreshReport:
    """Rebuild the warehouse table from delivered sheets or from a table of zip archives.

    Pass the same ``run_id`` to resume an interrupted run. Without one, every call starts a new run.
    """
    return run_stages(
        spark, refresh_stages(spark, source, lake, table), lake, table, run_id
    )


def refresh_stages(
    spark: SparkSession,
    source: Sheets | DataFrame,
    lake: Lake,
    table: str = DEFAULT_TABLE,
) -> dict[str, Stage]:
    """Return the three stages in execution order. Each overwrites its entire output, so it is idempotent."""
    return {
        "land": partial(land, source, lake, table),
        "process": partial(process_landed, spark, lake, table, replace=True),
        "load": partial(load_warehouse, spark, lake, table),
    }


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Stage],
    lake: Lake,
    table: str = DEFAULT_TABLE,
    run_id: str | None = None,
) -> RefreshReport:
    """Execute this run's unfinished stages while holding the table's writer lock.

    A stage is finished only once its counts are checkpointed, so no stage reads another's partial output.
    Only the latest run's checkpoint is kept, because each run overwrites the output of earlier ones.
    """
    run_id = run_id or uuid.uuid4().hex
    checkpoint_path = lake.state(table, "refresh.json")
    with sole_writer(spark, lake, table):
        finished = _finished_stages(spark, checkpoint_path, run_id)
        save_checkpoint = partial(
            _save_progress, spark, checkpoint_path, run_id, finished
        )
        save_checkpoint()
        for name, stage in stages.items():
            if name not in finished:
                finished[name] = asdict(_run_with_retry(name, stage))
                save_checkpoint()
    report = RefreshReport(
        **{metric: n for counts in finished.values() for metric, n in counts.items()}
    )
    log.info("Refreshed %s: %s", table, report)
    return report


def _run_with_retry(name: str, stage: Stage) -> StageReport:
    try:
        return stage()
    except Exception:
        log.warning("Stage %s failed and gets one more attempt", name, exc_info=True)
        return stage()


def _finished_stages(
    spark: SparkSession, record: str, run_id: str
) -> dict[str, dict[str, int]]:
    if not storage.exists(spark, record):
        return {}
    try:
        progress = json.loads(storage.read_text(spark, record))
    except json.JSONDecodeError:
        log.warning("%s was cut short, so the run starts over", record)
        return {}
    return progress["finished"] if progress["run_id"] == run_id else {}


def _save_progress(
    spark: SparkSession, record: str, run_id: str, finished: Mapping[str, dict]
) -> None:
    storage.write_text(
        spark, record, json.dumps({"run_id": run_id, "finished": finished})
    )
