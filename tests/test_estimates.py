"""Tests that compare sketch estimates and samples with exact results."""

import bisect
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    make_item,
    sample_dir,
)
from wastelens.exploration.overview import estimate_cardinalities
from wastelens.exploration.queries import approx_column_cardinality
from wastelens.operators.cleaning import title_case_categories
from wastelens.quality.queries import stratified_audit_sample
from wastelens.quality.sampling import BUCKETS, sample_by_food_type
from wastelens.reports.queries import (
    approx_quantiles_by_food_type,
    approx_rolling_distinct,
)
from wastelens.schemas import RAW_COLUMNS
from wastelens.sources.tables import raw_items


def assert_near(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    cardinalities = approx_column_cardinality(spark, data_dir).collect()
    assert [row["column_name"] for row in cardinalities] == list(RAW_COLUMNS)
    for name, non_null_count, estimate in cardinalities:
        exact_counts = connect_duckdb(data_dir).sql(
            f"SELECT count({name}), count(DISTINCT {name}) FROM waste_raw"
        )
        [(expected_non_null, expected_distinct)] = exact_counts.fetchall()
        assert non_null_count == expected_non_null
        assert_near(estimate, expected_distinct)


def test_cardinality_estimates_ignore_duplicates_and_partitioning(spark):
    raw_df = raw_items(spark, sample_dir("sf0.01"))
    expected_df = estimate_cardinalities(raw_df).withColumn(
        "filled_rows", F.col("filled_rows") * 2
    )
    assert_same_rows(
        estimate_cardinalities(raw_df.union(raw_df).repartition(50)), expected_df
    )


def test_sample_has_expected_size_and_is_subset_of_input(spark, data_dir):
    population = (
        title_case_categories(raw_items(spark, data_dir))
        .select("id", "image_id", "food_type")
        .collect()
    )
    stratum_sizes = Counter(row["food_type"] for row in population)
    sample = stratified_audit_sample(spark, data_dir).collect()
    assert Counter(row["food_type"] for row in sample) == {
        food_type: min(size, 100) for food_type, size in stratum_sizes.items()
    }
    assert Counter(row[:3] for row in sample) <= Counter(map(tuple, population))
    for row in sample:
        size = stratum_sizes[row["food_type"]]
        assert (row["stratum_rows"], row["weight"]) == (size, size / min(size, 100))
    for food_type in (
        food_type for food_type, size in stratum_sizes.items() if size >= 1000
    ):
        median = statistics.median(
            row["id"]
            for row in population
            if row["food_type"] == food_type and row["id"]
        )
        in_lower_half = [
            row["id"] <= median
            for row in sample
            if row["food_type"] == food_type and row["id"]
        ]
        assert 0.25 <= statistics.mean(in_lower_half) <= 0.75


def test_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    raw_df = raw_items(spark, awkward_dir)
    sample_counts = Counter(sample_by_food_type(raw_df, size=5, seed=1).collect())
    assert (
        Counter(sample_by_food_type(raw_df.repartition(7), size=5, seed=1).collect())
        == sample_counts
    )
    assert (
        Counter(sample_by_food_type(raw_df, size=5, seed=2).collect()) != sample_counts
    )


@pytest.mark.parametrize("buckets", [1, 8, BUCKETS])
def test_duplicate_and_unique_rows_are_sampled_at_same_rate(spark, buckets):
    rows = [make_item(id=0)] * 100 + [make_item(id=i) for i in range(1, 201)]
    strata = F.explode(F.sequence(F.lit(1), F.lit(200)).cast("array<string>"))
    sample_df = sample_by_food_type(
        make_df(spark, rows).withColumn("food_type", strata), size=30, buckets=buckets
    )
    duplicate_counts = [
        row[1]
        for row in sample_df.groupBy("food_type")
        .agg(F.count_if(F.col("id") == 0))
        .collect()
    ]
    # Sampling 30 of 300 rows, 100 of them duplicates, gives a hypergeometric count with mean 10 and variance 6.02.
    assert statistics.mean(duplicate_counts) == pytest.approx(10, abs=0.6)
    assert statistics.variance(duplicate_counts) == pytest.approx(6.02, abs=2)
