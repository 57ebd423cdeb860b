"""End-to-end CLI tests, from synthetic input files to output tables."""

import json
import os

import pytest

from tests.support import (
    HEADER,
    collect_sorted_values,
    make_df,
    make_item,
    processed,
    record,
    update,
    make_zip,
)
from wastelens import cli
from wastelens.plans.land import read_landed_items
from wastelens.plans.load import read_warehouse, warehouse_table
from wastelens.plans.publish import REPORTS, publish_reports
from wastelens.registry import queries
from wastelens.schemas import UPDATE_SCHEMA
from wastelens.streaming.items import LatestItems
from wastelens.streaming.totals import top_products_table
from wastelens.streaming.warehouse import LIVE_TABLE


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    """Return a CLI runner for the test lake. Each command starts with an empty catalog, as a new process would."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args) -> dict:
        cli.main([*map(str, args), "--lake", lake.root, "--database", lake.database])
        for table in (
            spark.catalog.listTables(lake.database)
            if spark.catalog.databaseExists(lake.database)
            else []
        ):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {lake.table_name(table.name)}"
            )
        return json.loads(capsys.readouterr().out or "{}")

    return run_command


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    csv_text = "\n".join(
        [
            HEADER,
            record(id=1),
            record(id=2, food_detail="rice"),
            record(id=3, label_date="?"),
        ]
    )
    (inbox_dir / "walk.csv").write_text(csv_text)
    (inbox_dir / "download.zip").write_bytes(make_zip({"finds.csv": csv_text}))
    return inbox_dir


def test_refresh_from_archives_then_apply_corrections(
    spark, lake, run, inbox, tmp_path
):
    report = run("refresh", "--zip", inbox)
    assert (report["landed_rows"], report["removed_rows"], report["loaded_rows"]) == (
        3,
        1,
        2,
    )
    make_df(
        spark, [update(1, "2024-05-01", id=2, food_detail="oats")], UPDATE_SCHEMA
    ).write.parquet(f"{tmp_path}/u")
    assert run("correct", "--updates", tmp_path / "u")["touched_days"] == ["2024-03-01"]
    assert collect_sorted_values(read_warehouse(spark, lake), "food_detail") == [
        "Oats",
        "Yogurt",
    ]
    assert run("expire", "--now", "2999-01-31")["expired_rows"] == 3

    (inbox / "walk.csv").write_text(
        "\n".join([HEADER, record(id=1, food_detail="ham"), record(id=2)])
    )
    run("refresh", "--csv", inbox)
    run("correct", "--updates", tmp_path / "u", "--compact")
    assert collect_sorted_values(read_warehouse(spark, lake), "food_detail") == [
        "Ham",
        "Oats",
    ]


def test_run_stages_individually_then_apply_retention(spark, lake, run, inbox):
    assert run("land", "--csv", inbox) == {
        "landed_rows": 3,
        "malformed_rows": 0,
        "refused_files": 1,
    }
    assert run("process", "--drop", "image_id") == {"kept_rows": 2, "removed_rows": 1}
    assert run("load") == {"loaded_rows": 2}
    assert collect_sorted_values(read_warehouse(spark, lake), "id") == [1, 2]
    assert run("star") == {"loaded_rows": 2}
    assert run("expire")["expired_rows"] == 0
    assert run("compact", "--rows-per-file", 1) == {"rewritten_days": ["2024-03-01"]}
    assert run("unused") == {"folders": []}
    expiry_report = run("expire", "--now", "2999-01-31")
    assert expiry_report == {
        "expired_rows": 3,
        "undated_rows": 0,
        "first_kept_day": "2999-01-01",
    }
    assert run("process", "--replace") == {"kept_rows": 0, "removed_rows": 0}


@pytest.mark.parametrize(
    ("option", "name"), [("--csv", "download.zip"), ("--zip", "walk.csv")]
)
def test_refresh_exits_without_writing_when_source_has_no_valid_files(
    lake, run, inbox, option, name
):
    with pytest.raises(SystemExit, match="Nothing to land"):
        run("refresh", option, inbox / name)
    assert not os.path.exists(lake.root)


def test_republishing_keeps_previous_reports_readable(spark, lake, run, inbox):
    run("refresh", "--csv", inbox)
    previous_tables = run("publish", "--reports", "top_products")["tables"]
    assert list(previous_tables) == ["food_waste_top_products"]
    warehouse_table(spark, lake).replace_all(
        processed(spark, [make_item(food_detail="ham")])
    )
    published_tables = publish_reports(spark, lake).tables
    assert len(published_tables) == len(REPORTS)
    assert all(
        spark.table(lake.table_name(name)).first()["items"] == 1
        for name in published_tables
    )
    assert collect_sorted_values(
        spark.read.parquet(*previous_tables.values()), "food_detail"
    ) == ["Rice", "Yogurt"]


def test_stream_processes_all_available_data_for_each_feed(
    spark, lake, run, inbox, tmp_path
):
    make_df(spark, [make_item()]).write.parquet(f"{tmp_path}/items")
    make_df(spark, [update(7, "2024-05-01")], UPDATE_SCHEMA).write.parquet(
        f"{tmp_path}/updates"
    )
    for feed, source_dir in (
        ("sheets", inbox),
        ("items", tmp_path / "items"),
        ("updates", tmp_path / "updates"),
    ):
        run("stream", feed, "--folder", source_dir)
    assert collect_sorted_values(read_landed_items(spark, lake), "id") == [1, 2, 3]
    assert collect_sorted_values(
        read_warehouse(spark, lake, LIVE_TABLE), "food_detail"
    ) == ["Yogurt"]
    assert collect_sorted_values(
        top_products_table(spark, lake).read(), "food_detail"
    ) == ["Yogurt"]
    assert collect_sorted_values(LatestItems(spark, lake).read(), "update_id") == [7]


def test_query_command_writes_full_result(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["query", "waste_timing", "--data", awkward_dir, "--output", f"{tmp_path}/out"]
    )
    assert collect_sorted_values(spark.read.parquet(f"{tmp_path}/out"), "timing") == [
        "after",
        "before",
        "on",
    ]


def test_list_command_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == queries().keys() and all(descriptions.values())
