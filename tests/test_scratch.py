"""Test how scratch directories for intermediate results are resolved."""

import os
import tempfile
from types import SimpleNamespace

import pytest

from wastelens.scratch import CHECKPOINT_SETTING, new_folder, shared_folder


class UnconfiguredContext:
    """SparkContext stub with no checkpoint directory configured."""

    def __init__(self, master: str) -> None:
        self.master = master
        self.folder = None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = checkpoint_dir


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_folder(spark, "x")
    second_dir = new_folder(spark, "x")
    assert first_dir != second_dir
    assert first_dir.removeprefix("file:").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = SimpleNamespace(sparkContext=UnconfiguredContext("local[2]"), conf={})
    assert shared_folder(session) == shared_folder(session)
    assert len(os.listdir(tmp_path)) == 1


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(
            SimpleNamespace(sparkContext=UnconfiguredContext("yarn"), conf={})
        )
