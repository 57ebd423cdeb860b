"""Tests for sheet, CSV and archive ingestion and retention. All inputs are synthetic, some deliberately corrupted."""

import codecs
import csv
import datetime as dt
import io
import math
import os
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    collect_sorted_values,
    make_df,
    make_item,
    record,
    make_zip,
)
from wastelens.plans import land
from wastelens.plans.land import LandingReport
from wastelens.plans.queries import ingest_archives_to_lake
from wastelens.plans.retention import expire_deliveries
from wastelens.schemas import ARCHIVE_SCHEMA, RAW_SCHEMA
from wastelens.sources.lake import DEFAULT_TABLE
from wastelens.sources.tables import table_path


def read_quarantine(spark, lake, reason: str):
    return spark.read.parquet(lake.quarantine(DEFAULT_TABLE, reason))


def make_archives_df(spark, *contents: bytes | None):
    rows = (
        {"archive_id": n, "archive_name": f"{n}.zip", "zip_bytes": data}
        for n, data in enumerate(contents)
    )
    return make_df(spark, rows, ARCHIVE_SCHEMA)


def read_with_csv_module(text: str) -> list[tuple]:
    def parse_field(field: str, data_type: str):
        try:
            parsed = {"bigint": int, "double": float, "string": str}[data_type](field)
        except ValueError:
            return None
        return (
            None
            if field == "" or (data_type == "double" and not math.isfinite(parsed))
            else parsed
        )

    header, *records = csv.reader(io.StringIO(text, newline=""))
    rows = (
        dict(zip(header, fields, strict=True))
        for fields in records
        if len(fields) == len(header)
    )
    return [
        tuple(
            parse_field(row.get(f.name, ""), f.dataType.simpleString())
            for f in RAW_SCHEMA
        )
        for row in rows
    ]


def test_csv_conversion_preserves_file_stem(spark, lake, tmp_path):
    path = tmp_path / "walk [1].csv.csv"
    path.write_text(f"{HEADER}\n{record()}\n")
    assert (
        land.convert_csv_file(spark, str(path), lake)
        == f"{lake.root}/raw/walk [1].csv.parquet"
    )
    assert_same_rows(
        land.read_landed_items(spark, lake, "walk [1].csv.parquet"), [make_item()]
    )


@pytest.mark.parametrize("name", ["a.CSV", "a.csv.bak", "a_csv", "a.csv "])
def test_csv_conversion_rejects_other_extensions_and_writes_nothing(
    spark, lake, tmp_path, name
):
    (tmp_path / name).write_text(f"{HEADER}\n{record()}\n")
    with pytest.raises(ValueError, match="csv"):
        land.convert_csv_file(spark, str(tmp_path / name), lake)
    assert not os.path.exists(lake.root)


def test_archive_ingestion_matches_standard_library(spark, data_dir):
    expected = []
    for row in pq.read_table(table_path(data_dir, "source_archives")).to_pylist():
        content = io.BytesIO(row["zip_bytes"] or b"")
        if zipfile.is_zipfile(content):
            archive = zipfile.ZipFile(content)
            for name in (name for name in archive.namelist() if name.endswith(".csv")):
                items = read_with_csv_module(archive.read(name).decode())
                expected += [(row["archive_id"], name, *values) for values in items]
    assert_same_rows(ingest_archives_to_lake(spark, data_dir), expected)


def test_corrupt_member_quarantines_only_its_own_archive(spark, lake):
    csv_text = f"{HEADER}\n{record()}\n"
    members = {
        "first.csv": csv_text,
        "folder/": "",
        "about.txt": "checked by its checksum",
    }
    valid_zip = make_zip(members, zipfile.ZIP_STORED)
    corrupt_zip = valid_zip.replace(b"checksum", b"CHECKSUM")
    report = land.land(
        make_archives_df(
            spark, valid_zip, corrupt_zip, valid_zip[:-5], b"no archive", None
        ),
        lake,
    )
    assert report == LandingReport(landed_rows=1, malformed_rows=0, refused_files=5)
    assert collect_sorted_values(
        land.read_landed_archives(spark, lake), "archive_id"
    ) == [0]
    rejected_df = read_quarantine(spark, lake, "refused").select(
        "archive_id", "member_name"
    )
    assert_same_rows(
        rejected_df, [(0, "about.txt"), (1, None), (2, None), (3, None), (4, None)]
    )


def test_archive_members_use_own_headers_and_preserve_line_breaks(spark, lake):
    members = {
        "a.csv": codecs.BOM_UTF8
        + f"{HEADER}\r\n".encode()
        + record(label_explanation="x\r\ny").encode(),
        "deep/b.csv": "id\n" + "\n".join(["7"] * 20_000) + "\n1,2\n",
        "empty.csv": "",
    }
    assert land.land(make_archives_df(spark, make_zip(members)), lake) == LandingReport(
        20_001, 1, 0
    )
    assert_same_rows(
        land.read_landed_items(spark, lake).filter("id = 1"),
        [make_item(label_explanation="x\r\ny")],
    )
    assert_same_rows(
        read_quarantine(spark, lake, "malformed").select("member_name", "line_no"),
        [("deep/b.csv", 20_002)],
    )
