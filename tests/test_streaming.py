"""Test the streaming jobs with synthetic out-of-order input and simulated mid-batch crashes."""

import random
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_values,
    connect_duckdb,
    make_df,
    make_item,
    record,
    update,
)
from wastelens.plans.land import land, read_landed_items, read_landed_sheets
from wastelens.plans.load import read_warehouse
from wastelens.quality.queries import rejected_row_count
from wastelens.schemas import ARCHIVE_SCHEMA, RAW_SCHEMA, UPDATE_SCHEMA
from wastelens.sources import storage
from wastelens.sources.tables import TABLE_SCHEMAS, read_table, table_path
from wastelens.sources.versions import ChangeLog
from wastelens.statements import load_statement
from wastelens.streaming import totals, updates
from wastelens.streaming.items import LatestItems
from wastelens.streaming.landing import (
    land_arriving_sheets,
    lines_in_files,
    watch_folder,
)
from wastelens.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    await_all,
    make_latest_totals_selector,
    read_file_stream,
    replay,
)


def delete_last_commits(lake) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(lake.root, "state").glob("*/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def rough_feed(spark, lake, awkward_dir, tmp_path) -> Callable:
    """Return a function that streams a randomly ordered table to a job in three batches, replaying the second."""

    def run_job(table_name: str, job: Callable) -> None:
        arrow_table = pq.read_table(table_path(awkward_dir, table_name))
        shuffled_indices = random.Random(11).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_ids in ([0, 1], [2]):
            delete_last_commits(lake)
            for batch_id in batch_ids:
                pq.write_table(
                    arrow_table.take(shuffled_indices[batch_id::3]),
                    input_dir / f"{batch_id}.parquet",
                )
            queries = job(
                read_file_stream(
                    spark, str(input_dir), TABLE_SCHEMAS[table_name], files_per_batch=1
                )
            )
            await_all(queries if isinstance(queries, list) else [queries])

    return run_job


def assert_matches_reference_sql(result_df, query_name: str, data_dir: str) -> None:
    assert_matches_sql(
        result_df, load_statement("wastelens.streaming", query_name), data_dir
    )


def test_files_in_watched_dir_are_ingested_exactly_once(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for item_id, filename in enumerate(["tournée [1].csv", "notes.txt", "50% off.csv"]):
        delete_last_commits(lake)
        (input_dir / filename).write_text(f"{HEADER}\n{record(id=item_id)}\n")
        land_arriving_sheets(
            watch_folder(spark, str(input_dir)), lines_in_files, lake
        ).awaitTermination()
    assert_same_rows(read_landed_items(spark, lake), [make_item(id=0), make_item(id=2)])


def test_daily_totals_count_each_item_once(spark, lake, awkward_dir, rough_feed):
    rough_feed("waste_raw", partial(totals.keep_daily_totals, lake=lake))
    table = totals.daily_totals_table(spark, lake)
    assert_matches_reference_sql(table.read(), "stream_daily_totals", awkward_dir)
    cumulative_counts = [
        sum(collect_sorted_values(table.read(batch_id), "items"))
        for batch_id in range(3)
    ]
    assert cumulative_counts[0] < cumulative_counts[1] < cumulative_counts[2]


def test_batch_writes_only_changed_totals(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for food_types in (["perishable", "packaged"], ["packaged"]):
        make_df(
            spark, [make_item(food_type=name) for name in food_types]
        ).write.parquet(input_dir, mode="append")
        totals.keep_daily_totals(
            read_file_stream(spark, input_dir, RAW_SCHEMA), lake
        ).awaitTermination()
    table = totals.daily_totals_table(spark, lake)
    assert_same_rows(
        table.changes.read(1).select("food_type", "items"), [("Packaged", 2)]
    )
    assert_same_rows(
        table.read().select("food_type", "items"), [("Packaged", 2), ("Perishable", 1)]
    )


def test_change_log_reads_from_latest_snapshot_without_listing_dirs(
    spark, tmp_path, monkeypatch
):
    table = ChangeLog(
        spark,
        str(tmp_path),
        "key long, n long",
        make_latest_totals_selector("n", by=["key"]),
        snapshot_every=3,
    )
    for batch_id in range(8):
        table.write(
            make_df(spark, [{"key": batch_id % 5, "n": batch_id}], "key long, n long"),
            batch_id,
        )
    monkeypatch.delattr(storage, "list_folder")
    assert collect_sorted_values(table.read(), "n") == [3, 4, 5, 6, 7]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 3


def test_top_product_counts_survive_restart(spark, lake, awkward_dir, rough_feed):
    rough_feed("waste_raw", partial(totals.keep_top_products, lake=lake))
    assert_matches_reference_sql(
        totals.top_products_table(spark, lake).read(),
        "stream_top_products",
        awkward_dir,
    )


def test_product_entering_top_n_includes_earlier_counts(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for products in (["ham"] * 3 + ["rice"] * 2, ["oats"], ["rice"] * 2):
        make_df(
            spark, [make_item(food_detail=name) for name in products]
        ).write.parquet(input_dir, mode="append")
        totals.keep_top_products(
            read_file_stream(spark, input_dir, RAW_SCHEMA), lake, limit=1
        ).awaitTermination()
    table = totals.top_products_table(spark, lake)
    assert_same_rows(table.read(1), [("Perishable", 1, "Ham", 3)])
    assert_same_rows(table.read(2), [("Perishable", 1, "Rice", 4)])


def test_update_log_deduplicates_across_restart(spark, lake, awkward_dir, rough_feed):
    rough_feed("waste_updates", partial(updates.log_updates, lake=lake))
    assert_matches_reference_sql(
        updates.read_update_log(spark, lake), "stream_deduplicate_updates", awkward_dir
    )


def test_reject_monitor_counts_each_update_once(spark, lake, awkward_dir, rough_feed):
    rough_feed("waste_updates", partial(updates.monitor_rejects, lake=lake))
    assert_matches_reference_sql(
        updates.reject_windows_table(spark, lake).read(),
        "stream_reject_monitor",
        awkward_dir,
    )


def test_each_update_is_routed_to_exactly_one_sink(
    spark, lake, awkward_dir, rough_feed
):
    rough_feed("waste_updates", partial(updates.route_updates, lake=lake))
    assert_matches_reference_sql(
        updates.summarize_routing(spark, lake), "stream_late_row_routing", awkward_dir
    )
    ids_by_sink = [
        collect_sorted_values(spark.read.parquet(path), "update_id")
        for path in updates.get_route_paths(lake).values()
    ]
    expected_ids = connect_duckdb(awkward_dir).sql(
        "SELECT DISTINCT update_id FROM waste_updates WHERE NOT withdrawn ORDER BY 1"
    )
    assert all(ids_by_sink)
    assert sorted(sum(ids_by_sink, [])) == [
        update_id for (update_id,) in expected_ids.fetchall()
    ]


def test_latest_items_are_correct_across_snapshot_boundary(
    spark, lake, awkward_dir, rough_feed
):
    latest_items = LatestItems(spark, lake, snapshot_every=2)
    rough_feed("waste_updates", latest_items.follow)
    assert_matches_reference_sql(
        latest_items.read(), "stream_upsert_items", awkward_dir
    )


def test_only_newer_update_restores_withdrawn_item(spark, lake):
    latest_items = LatestItems(spark, lake, snapshot_every=1)
    batches = [
        [
            update(1, "2024-05-02", withdrawn=True, id=1),
            update(2, "2024-05-02", withdrawn=True, id=2),
        ],
        [
            update(3, "2024-05-01", id=1),
            update(4, "2024-05-03", id=2),
            update(5, "2024-05-03", id=None),
        ],
    ]
    for batch_id in (0, 1, 1):
        latest_items.merge(make_df(spark, batches[batch_id], UPDATE_SCHEMA), batch_id)
    assert collect_sorted_values(latest_items.read(), "update_id") == [4]
    assert collect_sorted_values(
        spark.read.parquet(lake.quarantine("latest_items", "without_id")), "update_id"
    ) == [5]


def test_replay_runs_multiple_batches_and_preserves_session_config(
    spark, lake, awkward_dir
):
    query = totals.keep_daily_totals(
        replay(spark, table_path(awkward_dir, "waste_raw"), RAW_SCHEMA), lake
    )
    query.awaitTermination()
    assert (
        len([progress for progress in query.recentProgress if progress.numInputRows])
        == 3
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


@pytest.mark.parametrize("chosen", [None, 3])
def test_state_partitions_use_default_parallelism_unless_configured(
    spark, lake, awkward_dir, chosen
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    if chosen:
        session.conf.set("spark.sql.shuffle.partitions", chosen)
    query = totals.keep_daily_totals(
        replay(session, table_path(awkward_dir, "waste_raw"), RAW_SCHEMA), lake
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == (
        chosen or spark.sparkContext.defaultParallelism
    )


def test_await_all_stops_other_queries_when_one_fails(
    spark, lake, awkward_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "broken.parquet").write_text("made up to be unreadable")
    updates_df = replay(spark, table_path(awkward_dir, "waste_updates"), UPDATE_SCHEMA)
    long_running_query = updates.log_updates(updates_df, lake, every="1 second")
    failing_query = totals.keep_daily_totals(
        read_file_stream(spark, str(tmp_path / "inbox"), RAW_SCHEMA), lake
    )
    with pytest.raises(StreamingQueryException):
        await_all([long_running_query, failing_query])
    assert not long_running_query.isActive
