"""Tests for exact row deduplication, using synthetic data."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_values, make_df, make_item
from wastelens.quality import duplicates
from wastelens.quality.duplicates import deduplicate_rows


def test_shuffles_only_candidate_duplicates(spark, shuffled_by_lookups):
    df = make_df(spark, [make_item(id=i % 1000) for i in range(1100)])
    assert Counter(collect_sorted_values(deduplicate_rows(df), "copies")) == {
        1: 900,
        2: 100,
    }
    assert 200 <= max(shuffled_by_lookups) < 210


def test_partition_size_is_bounded_when_all_rows_are_duplicated(spark):
    df = spark.range(0, 20_000, 1, 2).select((F.col("id") % 10_000).alias("id"))
    deduplicated_rows = (
        deduplicate_rows(df, rows_per_task=500)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.copies) for row in deduplicated_rows) == [
        (i, 2) for i in range(10_000)
    ]
    assert max(Counter(row.task for row in deduplicated_rows).values()) <= 500


def test_hash_collisions_do_not_merge_distinct_rows(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "fingerprint", lambda names: F.xxhash64("id"))
    duplicated_rows = [
        make_item(id=None),
        make_item(food_detail=None),
        make_item(approximate_dollar_value=float("nan")),
    ]
    df = make_df(
        spark,
        [
            *duplicated_rows * 2,
            make_item(),
            make_item(food_detail=""),
            make_item(food_detail="Yogurt"),
            make_item(id=77),
        ],
    )
    deduplicated_df = deduplicate_rows(df)
    assert deduplicated_df.dtypes == [*df.dtypes, ("copies", "bigint")]
    assert_same_rows(deduplicated_df, df.groupBy(*df.columns).count())
