"""Test the column type and schema contract reports."""

from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from wastelens.exploration.queries import column_types
from wastelens.quality.columns import compare_schemas
from wastelens.quality.queries import schema_contract
from wastelens.schemas import DATE_COLUMNS, DAYS_LEFT, DECLARED_SCHEMA, RAW_SCHEMA


def test_exploratory_cleaning_changes_only_date_column_types(spark, awkward_dir):
    raw = [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(RAW_SCHEMA, start=1)
    ]
    explored = [
        (position, name, "timestamp_ntz" if name in DATE_COLUMNS else dtype)
        for position, name, dtype in raw
    ]
    expected = [("raw", *row) for row in raw] + [("explored", *row) for row in explored]
    assert_same_rows(column_types(spark, awkward_dir), expected)


def test_schema_contract_reports_mismatches_on_empty_tables(spark, empty_dir):
    report_df = schema_contract(spark, empty_dir)
    assert report_df.filter("status = 'ok'").count() == 21
    expected = [
        ("raw", "id", None, "bigint", "undeclared"),
        ("raw", "image_id", None, "string", "undeclared"),
        ("raw", "date_collected", "date", "string", "wrong_type"),
        ("raw", "label_date", "date", "string", "wrong_type"),
        ("processed", "label_explanation", "string", None, "missing"),
        ("processed", DAYS_LEFT, None, "int", "undeclared"),
    ]
    assert_same_rows(report_df.filter("status <> 'ok'"), expected)


def test_schema_comparison_ignores_column_order(spark):
    report_df = compare_schemas(
        spark, {"reversed": StructType(DECLARED_SCHEMA.fields[::-1])}
    )
    assert {row["status"] for row in report_df.collect()} == {"ok"}
