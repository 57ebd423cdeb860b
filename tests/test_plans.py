"""Test the physical plan properties that let reports scale to very large tables."""

import re

import pytest

from tests.support import get_physical_plan, sample_dir
from wastelens.registry import queries
from wastelens.reports.headlines import filter_totals
from wastelens.sources.tables import processed_items


def get_executed_plan(spark, query_name: str) -> str:
    result_df = queries()[query_name](spark, sample_dir("sf0.001"))
    result_df.collect()
    return get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "approx_column_cardinality",
        "approx_quantiles_by_food_type",
        "average_waste_value",
        "category_cardinality",
        "category_spelling_variants",
        "category_timing_association",
        "column_completeness",
        "date_text_patterns",
        "days_left_quartiles_by_product",
        "days_until_expiry_histogram",
        "early_discard_streaks",
        "forecast_daily_waste",
        "mistyped_years",
        "most_wasted_products",
        "rejected_row_count",
        "retailer_scorecard",
        "table_shape",
        "top_products_per_retailer",
        "waste_map_grid",
        "waste_timing",
    ],
)
def test_query_scans_once_and_aggregates_before_shuffle(spark, name):
    plan = get_executed_plan(spark, name)
    assert plan.count("FileScan") == 1
    assert "Aggregate" in plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_report_prunes_columns_and_pushes_down_null_filters(spark, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(spark, "most_wasted_products")
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    )
    assert scanned_columns == [
        "date_collected",
        "food_detail",
        "label_date",
        "approximate_dollar_value",
    ]
    assert "IsNotNull(date_collected)" in plan and "IsNotNull(label_date)" in plan
    assert "TakeOrderedAndProject" in plan


def test_expanded_cube_rows_are_not_shuffled_by_retailer(spark):
    plan = get_physical_plan(
        filter_totals(processed_items(spark, sample_dir("sf0.001")))
    )
    (shuffle,) = re.findall(r"Exchange .*", plan.partition("Generate")[0])
    assert plan.count("FileScan") == 1
    assert "retailer_detail" not in shuffle
