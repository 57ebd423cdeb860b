"""Checkpoints and scratch directories on shared storage, so intermediate results survive executor loss."""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Where the setting is absent, a local session gets a temporary folder. A cluster has no such
    fallback, because its machines would each see a different one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_root is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_root or _temporary_folder())
    return sc.getCheckpointDir()


def _temporary_folder() -> str:
    """Create a local temporary directory that is removed on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="wastelens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, so downstream steps do not recompute or resample it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
