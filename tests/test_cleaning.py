"""Tests for daily job cleaning and strict exploratory cleaning, using synthetic items."""

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_values, make_df, make_item
from wastelens.exploration.strict import clean_strictly
from wastelens.operators.cleaning import clean_items
from wastelens.schemas import DATE_COLUMNS, DAYS_LEFT, PROCESSED_SCHEMA, RAW_COLUMNS


def test_processed_items_match_published_schema(spark):
    assert clean_items(make_df(spark, [make_item()])).schema == PROCESSED_SCHEMA


def test_filters_rows_by_date_length_and_nulls_unparseable_dates(spark):
    rows = [
        make_item(id=1, date_collected="2020-02-29", label_date="2021-03-01"),
        make_item(id=2, date_collected="2021-01-10", label_date="2021-01-05"),
        make_item(id=3, label_date="2021-13-45"),
        make_item(id=4, date_collected="not a date"),
        make_item(id=5, date_collected="2021-01"),
        make_item(id=6, date_collected=" 2021-01-01"),
        make_item(id=7, label_date=None),
    ]
    cleaned_df = clean_items(make_df(spark, rows), drop=[])
    assert_same_rows(
        cleaned_df.select("id", DAYS_LEFT), [(1, 366), (2, -5), (3, None), (4, None)]
    )


def test_title_casing_splits_only_on_spaces_and_applies_to_three_columns(spark):
    row = make_item(
        retailer_type="o'neil  two\tthree",
        food_type="READY-TO-EAT",
        food_detail=" éCLAIR",
        label_type="sAfe",
    )
    cleaned_df = clean_items(make_df(spark, [row])).select(
        "retailer_type", "food_type", "food_detail", "label_type"
    )
    assert_same_rows(
        cleaned_df, [("O'neil  Two\tthree", "Ready-to-eat", " Éclair", "sAfe")]
    )


def test_drop_list_can_be_empty_or_name_any_column(spark):
    raw_df = make_df(spark, [make_item()])
    assert clean_items(raw_df, drop=[]).columns == [*RAW_COLUMNS, DAYS_LEFT]
    cleaned_df = clean_items(raw_df, drop=["no_such_column", "food_type"])
    assert cleaned_df.columns == [
        name for name in (*RAW_COLUMNS, DAYS_LEFT) if name != "food_type"
    ]


def test_strict_cleaning_trims_whitespace_and_filters_by_date_length(spark):
    rows = [
        make_item(id=1, label_date="\t2024-03-10\n"),
        make_item(id=2, label_date=" " * 10),
        make_item(id=3, label_date=None),
    ]
    cleaned_df = clean_strictly(make_df(spark, rows))
    assert cleaned_df.columns == list(RAW_COLUMNS)
    assert_same_rows(
        cleaned_df.select("id", "label_date"), [(1, dt.datetime(2024, 3, 10))]
    )


def test_strict_cleaning_raises_on_invalid_date_even_if_no_date_column_is_selected(
    spark,
):
    raw_df = make_df(spark, [make_item(), make_item(label_date="2024-02-30")])
    with pytest.raises(SparkRuntimeException, match="2024-02-30"):
        clean_strictly(raw_df).select("id").collect()


def test_rows_with_invalid_dates_are_quarantined_unchanged(spark, tmp_path):
    invalid_row = make_item(id=2, label_date=" 2024-02-30")
    quarantine_path = str(tmp_path / "aside")
    cleaned_df = clean_strictly(
        make_df(spark, [make_item(), invalid_row, make_item(id=3, label_date="n/a")]),
        quarantine_path,
    )
    assert collect_sorted_values(cleaned_df, "id") == [1]
    assert_same_rows(spark.read.parquet(quarantine_path), [invalid_row])


@pytest.mark.parametrize("clean", [clean_items, clean_strictly])
def test_date_typed_columns_give_same_result_as_strings(spark, clean):
    raw_df = make_df(spark, [make_item(), make_item(label_date=None)])
    typed_df = raw_df.withColumns(
        {name: F.col(name).cast("date") for name in DATE_COLUMNS}
    )
    assert_same_rows(clean(typed_df), clean(raw_df))
