"""Tests for merging synthetic updates into the raw table, the warehouse table and the product totals."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted_values,
    get_parquet_mtimes,
    make_df,
    make_item,
    get_table_file_mtimes,
    update,
)
from wastelens.operators.cleaning import clean_items
from wastelens.plans.corrections import apply_corrections
from wastelens.plans.land import land
from wastelens.plans.load import read_warehouse, warehouse_table
from wastelens.plans.product_totals import ProductTotals
from wastelens.plans.raw_table import RawTable
from wastelens.quality.duplicates import diff_versions
from wastelens.schemas import DAY, UPDATE_SCHEMA
from wastelens.sources.lake import DEFAULT_TABLE


@pytest.mark.parametrize("compact", [False, True])
def test_latest_update_replaces_all_rows_with_same_id(spark, lake, compact):
    rows = [
        make_item(id=1),
        make_item(id=1),
        make_item(id=2),
        make_item(id=3),
        make_item(id=3),
        make_item(id=None),
    ]
    updates = [
        update(5, "2024-05-02", id=1, food_detail=None),
        update(4, "2024-05-02", id=1, food_detail="same moment, lower number"),
        update(9, "2024-05-01", id=1, food_detail="sent earlier"),
        update(6, "2024-05-01", withdrawn=True, id=2),
        update(7, "2024-05-01", withdrawn=True, id=77),
        *[update(8, "2024-05-01", id=4)] * 2,
        update(10, "2024-05-01", id=None),
    ]
    raw_table = RawTable(spark, lake)
    raw_table.start(make_df(spark, rows))
    expected = [
        make_item(id=1, food_detail=None),
        make_item(id=3),
        make_item(id=3),
        make_item(id=4),
        make_item(id=None),
    ]
    for version in (1, 2):
        report = apply_corrections(
            make_df(spark, updates, UPDATE_SCHEMA), lake, compact=compact
        )
        assert (report.version, report.updates_without_id) == (version, 1)
        assert_same_rows(raw_table.read(), expected)
    assert_same_rows(raw_table.read(0), rows)
    assert collect_sorted_values(
        spark.read.parquet(lake.quarantine(DEFAULT_TABLE, "without_id")), "update_id"
    ) == [10, 10]


def test_uncommitted_version_is_ignored_and_overwritten(spark, lake):
    raw_table = RawTable(spark, lake)
    raw_table.start(make_df(spark, [make_item(id=1)]))
    uncommitted_df = make_df(spark, [update(1, "2024-05-01", id=666)], UPDATE_SCHEMA)
    uncommitted_df.write.parquet(f"{raw_table.folder}/changes/version=1")
    assert collect_sorted_values(raw_table.read(), "id") == [1]
    with pytest.raises(LookupError):
        raw_table.read(1)
    apply_corrections(
        make_df(spark, [update(1, "2024-05-01", id=2)], UPDATE_SCHEMA), lake
    )
    assert collect_sorted_values(raw_table.read(1), "id") == [1, 2]


def test_merge_writes_only_changes_and_ignores_stale_updates(spark, lake):
    raw_table = RawTable(spark, lake)
    raw_table.start(make_df(spark, [make_item(id=i) for i in range(50)]))
    snapshot_mtimes = get_parquet_mtimes(f"{raw_table.folder}/snapshots")
    first_batch = [
        update(1, "2024-05-05", withdrawn=True, id=1),
        update(2, "2024-05-05", id=2, food_detail="ham"),
    ]
    second_batch = [
        update(3, "2024-05-04", id=1),
        update(4, "2024-05-06", id=2, food_detail="oats"),
    ]
    for updates in (first_batch, second_batch):
        apply_corrections(make_df(spark, updates, UPDATE_SCHEMA), lake)
    assert get_parquet_mtimes(f"{raw_table.folder}/snapshots") == snapshot_mtimes
    assert collect_sorted_values(
        spark.read.parquet(f"{raw_table.folder}/changes"), "update_id"
    ) == [1, 2, 4]
    raw_table.compact()
    apply_corrections(make_df(spark, first_batch + second_batch, UPDATE_SCHEMA), lake)
    products = [
        collect_sorted_values(
            raw_table.read(version).filter("id IN (1, 2)"), "food_detail"
        )
        for version in range(4)
    ]
    assert products == [["yogurt", "yogurt"], ["ham"], ["oats"], ["oats"]]


def test_large_merge_does_not_shuffle_unchanged_items(spark, lake, shuffled_by_lookups):
    raw_table = RawTable(spark, lake)
    rows = [make_item(id=item_id) for item_id in (*range(1000), None)]
    raw_table.start(make_df(spark, rows))
    rows[:100] = [make_item(id=item_id, food_detail="ham") for item_id in range(100)]
    updates = [update(row["id"], "2024-05-01", **row) for row in rows[:100]]
    apply_corrections(make_df(spark, updates, UPDATE_SCHEMA), lake, compact=True)
    assert_same_rows(raw_table.read(), rows)
    assert 100 <= max(shuffled_by_lookups) < 110


def test_diff_supports_any_two_versions(spark, lake):
    raw_table = RawTable(spark, lake)
    raw_table.start(
        make_df(
            spark,
            [
                make_item(id=1),
                make_item(id=2),
                make_item(id=3),
                make_item(id=3, food_detail="rice"),
            ],
        )
    )
    for update_id, changes in enumerate(
        [{"id": 1, "label_type": None}, {"id": 1}, {"id": 2, "withdrawn": True}]
    ):
        apply_corrections(
            make_df(spark, [update(update_id, "2024-05-01", **changes)], UPDATE_SCHEMA),
            lake,
        )
    raw_table.start(raw_table.read(0))
    expected = {
        (0, 1): [(1, "changed", 1, 1, ["label_type"])],
        (0, 3): [(2, "removed", 1, 0, [])],
        (3, 4): [(2, "added", 0, 1, [])],
        (0, 4): [],
    }
    for versions, expected_diff in expected.items():
        assert_same_rows(
            diff_versions(*raw_table.touched_between(*versions)), expected_diff
        )


def test_diff_shuffles_only_updated_items(spark, lake, shuffled_by_lookups):
    raw_table = RawTable(spark, lake)
    raw_table.start(make_df(spark, [make_item(id=i) for i in range(1000)]))
    updates = [update(i, "2024-05-01", id=i, food_detail="ham") for i in range(100)]
    apply_corrections(make_df(spark, updates, UPDATE_SCHEMA), lake)
    expected = [(i, "changed", 1, 1, ["food_detail"]) for i in range(100)]
    assert_same_rows(diff_versions(*raw_table.touched_between(0, 1)), expected)
    assert 100 <= max(shuffled_by_lookups) < 110


def test_rewrites_only_affected_partitions_and_drops_empty_ones(spark, lake):
    days = [
        "2024-03-01",
        "2024-03-02",
        "2024-03-03",
        "2024-03-03",
        "2024-02-30",
        "0023-11-14",
    ]
    raw_df = make_df(
        spark, [make_item(id=i, date_collected=day) for i, day in enumerate(days)]
    )
    updates = [
        update(1, "2024-05-01", id=1, date_collected="2024-03-09"),
        update(2, "2024-05-01", id=2, date_collected="2024-03-01", label_date="n/a"),
        update(3, "2024-05-01", withdrawn=True, id=4),
        update(4, "2024-05-01", withdrawn=True, id=5),
    ]
    raw_table = RawTable(spark, lake)
    warehouse = warehouse_table(spark, lake)
    raw_table.start(raw_df)
    warehouse.replace_all(clean_items(raw_df))
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_table_file_mtimes(warehouse.read()).items()
        if "2024-03-01" in str(path)
    }
    expected_partitions = [f"{DAY}=2024-03-0{day}" for day in (1, 3, 9)]

    affected_days_by_run = []
    for _ in range(2):
        report = apply_corrections(
            make_df(spark, updates, UPDATE_SCHEMA), lake, update_warehouse=True
        )
        affected_days_by_run.append(set(report.touched_days))
        assert_same_rows(read_warehouse(spark, lake), clean_items(raw_table.read()))
        assert (
            collect_sorted_values(
                spark.sql(f"SHOW PARTITIONS {warehouse.current().name}"), "partition"
            )
            == expected_partitions
        )
        assert (
            sorted(path.parent.name for path in get_table_file_mtimes(warehouse.read()))
            == expected_partitions
        )
        assert (
            unaffected_mtimes
            and unaffected_mtimes.items()
            <= get_table_file_mtimes(warehouse.read()).items()
        )
    assert affected_days_by_run[0] == {
        None,
        dt.date(23, 11, 14),
        *(dt.date(2024, 3, day) for day in (2, 3, 9)),
    }


def test_single_update_reads_full_rows_only_from_affected_partitions(spark, lake):
    rows = [make_item(id=i, date_collected=f"2024-03-0{1 + i % 3}") for i in range(30)]
    raw_table = RawTable(spark, lake)
    raw_table.start(make_df(spark, rows), by_day=True)
    warehouse_table(spark, lake).replace_all(clean_items(make_df(spark, rows)))
    # Deliberately give food_detail an incompatible type in the other partitions so reading it as a string fails.
    unaffected_paths = list(
        Path(raw_table.folder).glob("snapshots/*/*=2024-03-0[13]/*.parquet")
    )
    for path in unaffected_paths:
        arrow_table = pq.ParquetFile(path).read()
        pq.write_table(
            arrow_table.drop_columns("food_detail").append_column(
                "food_detail", arrow_table["collection_lat"]
            ),
            path,
        )
        path.with_name(f".{path.name}.crc").unlink()

    rows[4] = make_item(id=4, date_collected="2024-03-02", food_detail="ham")
    updates_df = make_df(spark, [update(1, "2024-05-01", **rows[4])], UPDATE_SCHEMA)
    assert apply_corrections(updates_df, lake, update_warehouse=True).touched_days == [
        dt.date(2024, 3, 2)
    ]
    assert len(unaffected_paths) == 2
    assert_same_rows(read_warehouse(spark, lake), clean_items(make_df(spark, rows)))


def test_rewriting_all_partitions_shuffles_only_updated_items_for_joins(
    spark, lake, shuffled_by_lookups
):
    rows = [
        make_item(id=i, date_collected=f"2024-03-0{1 + i % 3}") for i in range(1000)
    ]
    RawTable(spark, lake).start(make_df(spark, rows), by_day=True)
    warehouse_table(spark, lake).replace_all(clean_items(make_df(spark, rows)))
    rows[::10] = [row | {"food_detail": "ham"} for row in rows[::10]]
    updates = [update(row["id"], "2024-05-01", **row) for row in rows[::10]]
    apply_corrections(
        make_df(spark, updates, UPDATE_SCHEMA), lake, update_warehouse=True
    )
    assert_same_rows(read_warehouse(spark, lake), clean_items(make_df(spark, rows)))
    assert 100 <= max(shuffled_by_lookups) < 110


def test_totals_are_versioned_daily_and_ignore_replayed_and_stale_updates(spark, lake):
    totals = ProductTotals(spark, lake)
    expired_date = "2024-02-01"
    totals.open(
        make_df(
            spark,
            [
                make_item(id=1),
                make_item(id=1, food_detail="rice"),
                make_item(id=2, label_date=expired_date),
            ],
        )
    )
    updates = [
        update(1, "2024-05-01 08:00", id=1, food_detail="overtaken the same day"),
        update(2, "2024-05-01 09:00", id=1, food_detail="ham"),
        update(3, "2024-05-03 09:00", id=1, food_detail="yogurt"),
        update(4, "2024-05-04 09:00", withdrawn=True, id=2),
    ]
    assert list(totals.apply(make_df(spark, updates, UPDATE_SCHEMA))) == [1, 2, 3]
    assert_same_rows(totals.versions.read(0), [("Yogurt", 2, 1), ("Rice", 1, 1)])
    assert_same_rows(totals.versions.read(1), [("Yogurt", 1, 0), ("Ham", 1, 1)])
    assert_same_rows(totals.versions.read(2), [("Yogurt", 2, 1)])
    assert_same_rows(totals.versions.read(3), [("Yogurt", 1, 1)])

    stale_update = update(
        5, "2024-05-02", id=2, food_detail="sent before the withdrawal"
    )
    assert not totals.apply(make_df(spark, [*updates, stale_update], UPDATE_SCHEMA))
    totals.apply(
        make_df(
            spark,
            [update(6, "2024-05-01", id=3, food_detail="arrived late")],
            UPDATE_SCHEMA,
        )
    )
    assert_same_rows(totals.versions.read(), [("Yogurt", 1, 1), ("Arrived Late", 1, 1)])


def test_totals_recover_from_failure_between_daily_batches(spark, lake, monkeypatch):
    totals = ProductTotals(spark, lake)
    totals.open(make_df(spark, [make_item(id=1)]))
    updates_df = make_df(
        spark,
        [update(n, f"2024-05-0{n}", food_detail=f"take {n}") for n in (1, 2, 3)],
        UPDATE_SCHEMA,
    )
    table_type = type(totals.versions)
    original_write = table_type.write

    def fail_on_second_version(table, rows, version):
        if version == 2:
            raise OSError("made-up loss of the storage")
        return original_write(table, rows, version)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table_type, "write", fail_on_second_version)
        totals.apply(updates_df)
    assert_same_rows(totals.versions.read(), [("Take 1", 1, 1)])
    totals.apply(updates_df)
    assert_same_rows(totals.versions.read(), [("Take 3", 1, 1)])
