"""Tests for column expressions, using synthetic and deliberately malformed input."""

import csv
import datetime as dt
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from wastelens.functions import dates, measures, text
from wastelens.functions.comparison import fingerprint

LEAP_DAY = dt.date(2024, 2, 29)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = make_df(spark, ({"value": value} for value in values), f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def check(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases), strict=True)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_iso_dates(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-02",
        "2024/02/29",
        "2024-2-9T1",
    ]
    padded = ["2024-02-29\n", " 2024-02-29", "2024-02-29 00:00:00"]
    valid = {
        "2024-02-29": LEAP_DAY,
        "0023-11-14": dt.date(23, 11, 14),
        "1582-10-10": dt.date(1582, 10, 10),
    }
    check(spark, dates.parse_day, valid | dict.fromkeys(invalid + padded))


def test_day_status_reports_first_validation_error(spark):
    cases = {
        None: "missing",
        "": "wrong_length",
        " " * 10: "not_a_day",
        "🙁" * 10: "not_a_day",
        "2024-02-29": "ok",
    }
    check(spark, dates.day_status, cases)


def test_repair_day_parses_only_supported_formats(spark):
    repairable = [
        "\t2024-02-29\n",
        "2024-2-29",
        "2024/2/29",
        "02/29/2024",
        "20240229",
        "2024-02-29T99:99:99",
    ]
    unrepairable = [
        None,
        "29/02/2024",
        "24-02-29",
        "2024-02",
        "2024-2-29 10:00:00",
        "2023/02/29",
        "2024-02/29",
    ]
    check(
        spark,
        dates.repair_day,
        dict.fromkeys(repairable, LEAP_DAY) | dict.fromkeys(unrepairable),
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ([], [False, False]),
        ([None], [False, True]),
        ([LEAP_DAY], [True, False]),
        ([None, LEAP_DAY], [True, True]),
    ],
)
def test_is_in_days_matches_null_only_when_listed(spark, days, expected):
    assert (
        apply(
            spark, lambda _: dates.is_in_days("value", days), [LEAP_DAY, None], "date"
        )
        == expected
    )


def test_fold_normalizes_case_and_whitespace_but_preserves_accents(spark):
    check(
        spark, text.fold, {" CRÈME \t Fraîche\n": "crème fraîche", " ": "", None: None}
    )


def test_shape_replaces_ascii_only(spark):
    check(spark, text.shape, {"Mar 3é/２": "aaa 9é/２", "": "", None: None})


def test_words_and_segments_tokenize_entire_name(spark):
    cases = {
        "Chef's Low-fat\tYogurt, Twin Pack": [
            "chef's",
            "low-fat",
            "yogurt",
            "twin",
            "pack",
        ],
        "弁当 box (large)": ["弁当", "box", "large"],
        "?": [],
        None: [],
    }
    check(spark, text.words, cases)
    check(
        spark,
        text.segments,
        {
            "Acme (organic) Yogurt, 1 l": ["Acme ", "organic", " Yogurt", " 1 l"],
            None: [],
        },
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, 0.0, -2.0, math.nan, math.inf, -math.inf, None]
    assert apply(spark, measures.finite, values, "double") == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]


def test_bar_labels_round_half_to_even(spark):
    percentages = [0.5, 1.5, 2.5, 12.500001, 100.0]
    labels = apply(
        spark, lambda pct: measures.bar_label(F.lit(1200), pct), percentages, "double"
    )
    assert labels == [
        "1200 (0%)",
        "1200 (2%)",
        "1200 (2%)",
        "1200 (13%)",
        "1200 (100%)",
    ]


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None), ("", "")]
    df = make_df(spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string")
    assert df.select(fingerprint(["a", "b"])).distinct().count() == len(pairs)
