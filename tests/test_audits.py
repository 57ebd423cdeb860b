"""Tests for the coordinate, label type, year and archive audits, using synthetic rows with injected errors."""

import datetime as dt

from tests.support import (
    HEADER,
    assert_same_rows,
    collect_sorted_values,
    make_df,
    make_item,
    processed,
    record,
    make_zip,
)
from wastelens.plans.land import land_archives
from wastelens.quality.archives import audit_archives
from wastelens.quality.dates import find_year_typos
from wastelens.quality.labels import type_conflicts
from wastelens.quality.positions import misplaced_items
from wastelens.quality.queries import archive_audit
from wastelens.schemas import ARCHIVE_SCHEMA
from wastelens.sources.tables import read_table


def test_invalid_coordinates_are_classified_and_repaired(spark):
    def make_row(
        item_id: int,
        lat: float | None,
        long: float | None,
        retailer: str = "sample  GROCER",
    ) -> dict:
        return make_item(
            id=item_id,
            retailer_detail=retailer,
            collection_lat=lat,
            collection_long=long,
        )

    rows = [make_item()] * 3 + [
        make_row(2, 40.51, -73.49),
        make_row(3, -73.5, 40.5),
        make_row(4, 40.5, 73.5),
        make_row(5, 40.5, None),
    ]
    rows += [
        make_row(6, 0.0, 0.0),
        make_row(7, 12.0, 34.0),
        make_row(8, None, None, "New Shop"),
        make_row(9, 12.0, 34.0, "New Shop"),
    ]
    assert_same_rows(
        misplaced_items(make_df(spark, rows)).select(
            "id", "problem", "repaired_lat", "repaired_long"
        ),
        [
            (3, "swapped", 40.5, -73.5),
            (4, "lost_sign", 40.5, -73.5),
            (5, "missing", 40.5005, -73.4995),
            (6, "no_fix", 40.5005, -73.4995),
            (7, "far_away", None, None),
            (8, "missing", None, None),
        ],
    )


def test_label_type_conflicts_ignore_case_and_whitespace(spark):
    label_types = ["safety", " SAFETY", "safety", "stock", None, " "]
    rows = [make_item(label_type=label_type) for label_type in label_types] + [
        make_item(label_language="sell by", label_type="stock")
    ]
    assert_same_rows(
        type_conflicts(make_df(spark, rows)), [("use by", "stock", "safety", 1, 25.0)]
    )


def test_low_volume_date_is_year_typo_only_with_high_volume_match_in_another_year(
    spark,
):
    counts_by_day = {
        "2024-03-01": 40,
        "0024-03-01": 2,
        "2023-03-01": 3,
        "2000-01-01": 1,
    }
    items_df = processed(
        spark,
        [
            make_item(date_collected=day)
            for day, count in counts_by_day.items()
            for _ in range(count)
        ],
    )
    assert_same_rows(
        find_year_typos(items_df), [(dt.date(24, 3, 1), 2, dt.date(2024, 3, 1), 40)]
    )


def test_archive_audit_reports_duplicate_and_corrupt_archives(spark):
    valid_zip = make_zip(
        {
            "a.csv": f"{HEADER}\n{record()}\n\n1,2\n",
            "b.csv": HEADER,
            "about.txt": "Nothing to add",
        }
    )
    contents = [valid_zip, None, valid_zip, None, valid_zip[:-9], make_zip({})]
    rows = (
        {"archive_id": n, "archive_name": f"{n}.zip", "zip_bytes": data}
        for n, data in enumerate(contents)
    )
    assert_same_rows(
        audit_archives(make_df(spark, rows, ARCHIVE_SCHEMA)).drop("archive_name"),
        [
            (0, None, True, 2, 2, 1),
            (1, None, False, 0, 0, 0),
            (2, 0, True, 2, 2, 1),
            (3, None, False, 0, 0, 0),
            (4, None, False, 0, 0, 0),
            (5, None, True, 0, 0, 0),
        ],
    )


def test_archive_audit_counts_match_landing_report(spark, lake, data_dir):
    audit_df = archive_audit(spark, data_dir)
    report = land_archives(read_table(spark, data_dir, "source_archives"), lake)
    assert (
        sum(collect_sorted_values(audit_df, "records"))
        == report.landed_rows + report.malformed_rows
    )
    assert (
        sum(collect_sorted_values(audit_df, "refused_members"))
        + collect_sorted_values(audit_df, "readable").count(False)
        == report.refused_files
    )
