"""Hadoop FileSystem helpers for small metadata files stored alongside the data."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each entry name in ``folder`` to its modification time in epoch seconds; empty if ``folder`` is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.listStatus(hadoop_path)
    }


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextlib.contextmanager
def transient_file(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create an empty temporary file in ``folder``, yield its name and delete it on exit."""
    file_name = uuid.uuid4().hex
    fs, temp_path = _get_filesystem_and_path(spark, f"{folder}/{file_name}")
    fs.create(temp_path, False).close()
    try:
        yield file_name
    finally:
        fs.delete(temp_path, False)


def hidden_files(spark: SparkSession, pattern: str, ending: str) -> list[str]:
    """Recursively list hidden files with the suffix ``ending`` under a directory or glob pattern.

    Spark's readers skip a file if its name, or that of an intermediate directory, starts with ``_`` or ``.``.
    """

    def glob_status(*segments: str) -> list:
        fs, hadoop_path = _get_filesystem_and_path(
            spark, "/".join([pattern, *segments])
        )
        return fs.globStatus(hadoop_path) or []

    hidden_paths, depth = set(), 1
    while len(glob_status(*["*"] * depth)):
        for hidden_level in range(depth):
            segments = [
                "[_.]*" if level == hidden_level else "*" for level in range(depth)
            ]
            statuses = glob_status(*segments[:-1], segments[-1] + ending)
            hidden_paths.update(
                status.getPath().toString() for status in statuses if status.isFile()
            )
        depth += 1
    return sorted(hidden_paths)
