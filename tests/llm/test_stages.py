"""Tests for interrupting and resuming a multi-stage pipeline."""

import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_values
from wastelens.llm.stages import release_executor_memory, fingerprint_files, run_stages


def keep_even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def renumber(spark, docs, data_dir):
    return docs.withColumn("doc_id", F.col("doc_id") + 100)


def fail_while_writing(spark, docs, data_dir):
    return docs.withColumn(
        "doc_id",
        F.when(F.col("doc_id") < 4, F.col("doc_id")).otherwise(
            F.raise_error("stopped")
        ),
    )


def run(
    spark, output_dir, second_stage, origin: str = "first-delivery", rows: int = 6
) -> list:
    docs_df = spark.range(rows, numPartitions=1).toDF("doc_id")
    return list(
        run_stages(
            [("even", keep_even), ("second", second_stage)],
            docs_df,
            "",
            str(output_dir),
            origin,
        )
    )


def test_interrupted_run_resumes_from_failed_stage(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        run(spark, tmp_path, fail_while_writing)
    resumed = run(spark, tmp_path, renumber)
    assert [result.reused for result in resumed] == [True, False]
    assert collect_sorted_values(resumed[-1].rows, "doc_id") == [100, 102, 104]
    assert [result.folder for result in run(spark, tmp_path, fail_while_writing)] == [
        stage.folder for stage in resumed
    ]


def test_new_input_reruns_all_stages_and_preserves_previous_results(spark, tmp_path):
    first_run = run(spark, tmp_path, renumber)
    second_run = run(spark, tmp_path, renumber, origin="first", rows=0)
    assert not any(result.reused for result in second_run)
    assert (
        collect_sorted_values(first_run[-1].rows, "doc_id"),
        collect_sorted_values(second_run[-1].rows, "doc_id"),
    ) == ([100, 102, 104], [])


def test_fingerprint_tracks_file_changes_when_metadata_column_is_shadowed(
    spark, tmp_path
):
    def write_and_fingerprint(file_name: str, rows: int) -> str:
        pq.write_table(
            pa.table({"_metadata": pa.array(range(rows), pa.int64())}),
            tmp_path / file_name,
        )
        return fingerprint_files(spark.read.parquet(str(tmp_path)))

    fingerprints = [
        write_and_fingerprint(*file_spec)
        for file_spec in [("a", 0), ("a", 2), ("a", 4), ("b", 4)]
    ]
    assert (
        len(set(fingerprints)) == 4
        and fingerprint_files(spark.read.parquet(str(tmp_path))) == fingerprints[-1]
    )


def test_release_executor_memory_frees_only_unreferenced_broadcasts(spark):
    def run_broadcast_join():
        names_df = spark.range(10).select(F.col("id").cast("string").alias("name"))
        joined_df = names_df.join(F.broadcast(names_df), "name")
        assert len(joined_df.collect()) == 10
        return joined_df

    memory = spark._jvm.org.apache.spark.SparkEnv.get().memoryManager()
    active_df = run_broadcast_join()
    finished_dfs = [run_broadcast_join() for _ in range(3)]
    # Surviving a garbage collection makes these references as long-lived as those of a real stage.
    release_executor_memory(spark)
    target_bytes = (
        memory.storageMemoryUsed() - len(finished_dfs) * memory.pageSizeBytes()
    )
    deadline = time.monotonic() + 30
    finished_dfs.clear()
    while memory.storageMemoryUsed() > target_bytes:
        assert time.monotonic() < deadline
        release_executor_memory(spark)
        time.sleep(0.2)
    assert len(active_df.collect()) == 10
