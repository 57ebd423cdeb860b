"""Test processing, loading and the full refresh with synthetic items and simulated failures and crashes."""

import datetime as dt
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    HEADER,
    assert_same_rows,
    collect_sorted_values,
    get_parquet_mtimes,
    make_df,
    make_item,
    processed,
    record,
    get_table_file_mtimes,
)
from wastelens.operators.layout import ROWS_PER_TASK, cluster_evenly
from wastelens.plans.compaction import compact_days
from wastelens.plans.load import (
    external_table,
    load_warehouse,
    read_warehouse,
    warehouse_table,
)
from wastelens.plans.lock import TableBusyError, sole_writer
from wastelens.plans.process import (
    ProcessingReport,
    append_processed,
    process_raw,
    read_processed,
)
from wastelens.plans.queries import compact_warehouse_files
from wastelens.plans.refresh import RefreshReport, refresh
from wastelens.reports.trends import totals_between
from wastelens.schemas import DAY, PROCESSED_SCHEMA
from wastelens.sources.lake import DEFAULT_TABLE, Lake

FILES = {
    "a.csv": [
        HEADER,
        record(),
        record(),
        record(date_collected="2024-02-30"),
        record(label_date="n/a"),
        "cut,short",
    ],
    "b.txt": ["Nothing found"],
}
EXPECTED_REPORT = RefreshReport(
    landed_rows=4,
    malformed_rows=1,
    refused_files=1,
    kept_rows=3,
    removed_rows=1,
    loaded_rows=3,
)


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def process(spark, lake, rows, **options) -> ProcessingReport:
    path = f"{lake.root}/input"
    make_df(spark, rows).write.parquet(path, mode="overwrite")
    return process_raw(spark, path, lake, **options)


def partitions(spark, lake) -> list[str]:
    return collect_sorted_values(
        spark.sql(f"SHOW PARTITIONS {warehouse_table(spark, lake).current().name}"),
        "partition",
    )


def test_processing_reports_removed_rows_and_overwrites_only_with_replace(spark, lake):
    assert process(
        spark, lake, [make_item(), make_item(label_date="")]
    ) == ProcessingReport(kept_rows=1, removed_rows=1)
    with pytest.raises(AnalysisException, match="already exists"):
        process(spark, lake, [make_item(food_detail="rice")])
    assert collect_sorted_values(read_processed(spark, lake), "food_detail") == [
        "Yogurt"
    ]
    process(spark, lake, [make_item(food_detail="rice")], replace=True)
    assert collect_sorted_values(read_processed(spark, lake), "food_detail") == ["Rice"]


def test_load_fully_replaces_previous_load_without_modifying_source(
    spark, lake, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    process(spark, lake, [make_item(date_collected="2024-01-01")])
    load_warehouse(spark, lake)
    process(
        spark,
        lake,
        [make_item(label_type=""), make_item(date_collected="0000-00-00")],
        replace=True,
    )
    source_mtimes = get_parquet_mtimes(lake.processed(DEFAULT_TABLE))
    assert load_warehouse(spark, lake).loaded_rows == 2
    assert partitions(spark, lake) == [
        f"{DAY}=2024-03-01",
        f"{DAY}=__HIVE_DEFAULT_PARTITION__",
    ]
    assert read_warehouse(spark, lake).schema == PROCESSED_SCHEMA
    assert_same_rows(read_warehouse(spark, lake), read_processed(spark, lake))
    assert spark.read.parquet(warehouse_table(spark, lake).load_folder()).count() == 2
    assert collect_sorted_values(
        spark.read.parquet(*warehouse_table(spark, lake).unused_folders()), DAY
    ) == [dt.date(2024, 1, 1)]
    assert get_parquet_mtimes(lake.processed(DEFAULT_TABLE)) == source_mtimes


def test_external_table_reads_appended_files_and_ignores_other_extensions(spark, lake):
    process(spark, lake, [make_item()])
    table = external_table(spark, lake)
    table.register()
    assert table.name.endswith("`food_waste_external_table`")
    assert table.read().count() == 1
    append_processed(make_df(spark, [make_item(), make_item()]), lake)
    Path(table.folder, "readme.txt").write_text("No Parquet")
    assert table.read().count() == 3


def test_date_range_query_prunes_partitions(spark, lake):
    process(
        spark, lake, [make_item(date_collected=f"2024-03-0{day}") for day in (1, 2, 3)]
    )
    load_warehouse(spark, lake)
    next(
        Path(lake.warehouse(DEFAULT_TABLE)).glob(f"*/{DAY}=2024-03-03/*.parquet")
    ).write_bytes(b"unreadable")
    totals_df = totals_between(
        read_warehouse(spark, lake), dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    )
    assert collect_sorted_values(totals_df, "items") == [1, 1]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_day_is_written_by_multiple_tasks_and_small_day_by_one(
    spark, lake, configure, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    offset = F.when(F.col("id") % 1000 == 0, 1).otherwise(0)
    df = spark.range(0, 200_000, 1, 8).withColumn(
        DAY, F.date_add(F.lit(dt.date(2024, 3, 1)), offset)
    )
    warehouse_table(spark, lake).replace_all(df)
    files_per_day = Counter(
        path.parent.name for path in get_table_file_mtimes(read_warehouse(spark, lake))
    )
    assert files_per_day[f"{DAY}=2024-03-01"] > 1
    assert files_per_day[f"{DAY}=2024-03-02"] == 1


def test_load_splits_single_large_file_into_bounded_partitions(
    spark, lake, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.minPartitionNum", "1")
    raw_path, sizes = str(tmp_path / "raw"), []
    dates = dict.fromkeys([DAY, "label_date"], F.lit("2024-03-01"))
    spark.range(0, 1_100_000, 1, 1).withColumns(dates).write.parquet(raw_path)

    def cluster_evenly_spy(df, columns):
        sizes.extend(
            collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return cluster_evenly(df, columns)

    monkeypatch.setattr("wastelens.sources.catalog.cluster_evenly", cluster_evenly_spy)
    process_raw(spark, raw_path, lake)
    assert load_warehouse(spark, lake).loaded_rows == 1_100_000
    assert max(sizes) <= ROWS_PER_TASK


def test_new_session_finds_empty_committed_load_and_ignores_uncommitted_load(
    spark, lake
):
    table = warehouse_table(spark, lake)
    items_df = processed(spark, [make_item()])
    items_df.write.parquet(table.folder, partitionBy=DAY)
    with pytest.raises(LookupError, match="no finished load"):
        read_warehouse(spark, lake)
    table.replace_all(items_df.filter("id = 0"))
    spark.sql(f"DROP VIEW {table.name}")
    assert read_warehouse(spark, lake).isEmpty()


def test_failed_write_preserves_previous_load_in_current_and_new_catalog(spark, lake):
    table = warehouse_table(spark, lake)
    previous_df = processed(spark, [make_item(id=1), make_item(id=2)])
    table.replace_all(previous_df)
    failing_df = spark.range(0, 1000, 1, 4).withColumns(
        {
            DAY: F.lit(dt.date(2024, 3, 1)),
            "check": F.assert_true(F.col("id") < 999, "made-up failure").cast("string"),
        }
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_all(table.stage_as_arranged(failing_df))
    Path(table.folder, "_layouts", "2").write_text('{"version": 2, "cut sh')
    assert collect_sorted_values(spark.table(table.name), "id") == [1, 2]
    assert collect_sorted_values(
        read_warehouse(spark.newSession(), Lake(lake.root, f"{lake.database}_new")),
        "id",
    ) == [1, 2]


def test_loads_are_atomic_for_concurrent_reader(spark, lake):
    table = warehouse_table(spark, lake)
    reader_session = spark.newSession()
    observed_ids = set()

    def run_load(load_id: int) -> None:
        table.replace_all(
            processed(
                spark,
                [
                    make_item(id=load_id, date_collected=f"2024-0{load_id}-0{n}")
                    for n in (1, 2)
                ],
            )
        )

    run_load(1)
    with ThreadPoolExecutor(max_workers=1) as pool:
        futures = [pool.submit(run_load, load_id) for load_id in (2, 3, 4)]
        while not futures[-1].done():
            observed_ids.add(
                tuple(collect_sorted_values(reader_session.table(table.name), "id"))
            )
    assert observed_ids <= {(load_id, load_id) for load_id in range(1, 5)}
    assert collect_sorted_values(reader_session.table(table.name), "id") == [4, 4]


def test_compaction_skips_compact_partitions_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    table = warehouse_table(spark, lake)
    batches = [
        ["2024-03-01"] * 7 + ["2024-03-02"] * 3,
        *(["2024-03-03", "2024-02-30"] * n for n in (1, 1, 2)),
    ]
    initial_df, *append_dfs = (
        processed(spark, [make_item(date_collected=day) for day in days])
        for days in batches
    )
    table.replace_all(initial_df)
    for rows in append_dfs:
        table.append(rows)
    rows = table.read().collect()
    mtimes_before = get_table_file_mtimes(table.read())

    def simulate_crash(*_) -> None:
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(type(table), "replace_days", simulate_crash)
        compact_days(table, rows_per_file=3)
    assert len(rows) == 18 and get_table_file_mtimes(table.read()) == mtimes_before

    assert compact_days(table, rows_per_file=3).rewritten_days == [
        None,
        dt.date(2024, 3, 1),
        dt.date(2024, 3, 3),
    ]
    mtimes_after = get_table_file_mtimes(table.read())
    assert_same_rows(table.read(), rows)
    assert sorted(Counter(path.parent.name for path in mtimes_after).values()) == [
        1,
        2,
        2,
        3,
    ]
    assert [
        path.parent.name for path, _ in mtimes_before.items() & mtimes_after.items()
    ] == [f"{DAY}=2024-03-02"]
    assert (
        compact_days(table, rows_per_file=3).rewritten_days == []
        and get_table_file_mtimes(table.read()) == mtimes_after
    )


def test_load_does_not_drop_managed_table_with_same_name(spark, lake, tmp_path):
    spark.sql(f"CREATE DATABASE {lake.database} LOCATION '{tmp_path}/managed'")
    spark.range(3).write.saveAsTable(lake.table_name(DEFAULT_TABLE))
    process(spark, lake, [make_item()])
    with pytest.raises(ValueError, match="exists"):
        load_warehouse(spark, lake)
    assert spark.table(lake.table_name(DEFAULT_TABLE)).count() == 3


@pytest.mark.parametrize("name", ["", ".", "..", "../elsewhere"])
def test_lake_rejects_empty_and_path_traversal_names(name):
    with pytest.raises(ValueError, match="folder name"):
        Lake("/lake").processed(name)


def test_active_writer_holds_lock_past_initial_lease(spark, lake):
    with sole_writer(spark, lake, DEFAULT_TABLE, lease=2):
        time.sleep(2.5)
        with pytest.raises(TableBusyError), sole_writer(
            spark, lake, DEFAULT_TABLE, lease=2
        ):
            pass


def test_stale_lock_from_killed_writer_expires(spark, lake):
    lock_file = Path(lake.state(DEFAULT_TABLE, "claims"), "killed")
    lock_file.parent.mkdir(parents=True)
    lock_file.touch()
    os.utime(lock_file, (time.time() - 3600,) * 2)
    with sole_writer(spark, lake, DEFAULT_TABLE):
        assert lock_file.exists()
