"""Tests for source mixing on synthetic data, validated against an iterative reference allocation of targets."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
    split_on_whitespace,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, sample_dir
from wastelens.llm.mixing import (
    MixSettings,
    apply_mix,
    plan_mix,
    assign_round_robin_weights,
    word_count,
)
from wastelens.llm.queries import source_mixing


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_near_targets(rows: list[tuple]) -> None:
    """Assert that each source is near its target, given ``(source, size, source_size, target, sampled_words)`` rows."""
    sizes = Counter()
    for source, size, *_ in rows:
        sizes[source] += size
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row[1:] for row in rows if row[0] == source]
        assert all(
            (source_size, actual_target) == (sizes[source], pytest.approx(target))
            for _, source_size, actual_target, _ in source_rows
        )
        assert (
            abs(sum(row[3] for row in source_rows) - target)
            <= max(row[0] for row in source_rows) / 2 + 1e-6
        )
        copy_counts = {
            sampled_words / size for size, _, _, sampled_words in source_rows if size
        }
        assert (
            copy_counts <= {0, 1, 2, 3}
            and max(copy_counts, default=0) - min(copy_counts, default=0) <= 1
        )


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(1)
    doc_counts = {"Z": 300, "a": 2, "b": 40, "é": 150, "😀": 60, "～": 200, "": 90}
    rows = [
        (n, generate_text(rng, rng.randrange(200)), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        *make_edge_case_texts(),
        *[(5, generate_text(rng, 50), "Z")] * 400,
        (6, None, "wordless"),
    ]
    df = documents(spark, rows)

    def collect_mix_plan(df):
        plan_df = plan_mix(df, assign_round_robin_weights(df), word_count("text"))
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan_df))
        return plan_df.selectExpr(
            "source", "size", "source_size", "target", "size * copies", "doc_id"
        ).collect()

    baseline_rows = collect_mix_plan(df)
    assert sorted(row["size"] for row in baseline_rows) == sorted(
        len(split_on_whitespace(row[1])) for row in rows
    )
    assert_near_targets([row[:5] for row in baseline_rows])
    assert_same_rows(collect_mix_plan(df.repartition(7)), baseline_rows)


def test_inclusion_odds_are_proportional_to_preference(spark):
    rows = [
        {"doc_id": n, "source": "web" if n < 9000 else "unwanted", "quality": n % 3 * 2}
        for n in range(9100)
    ]
    df = make_df(spark, rows, "doc_id long, source string, quality int")
    weights_df = make_df(
        spark, [{"source": "web", "weight": 1.0}], "source string, weight double"
    )
    mixed_rows = apply_mix(
        df, weights_df, F.lit(1), MixSettings(share=3000 / 9100, preference="quality")
    ).collect()
    quality_counts = Counter(row["quality"] for row in mixed_rows)
    assert (
        len({row["doc_id"] for row in mixed_rows if row["source"] == "web"})
        == len(mixed_rows)
        == 3000
        and quality_counts[0] == 0
    )
    assert (quality_counts[4] / (3000 - quality_counts[4])) / (
        quality_counts[2] / (3000 - quality_counts[2])
    ) == pytest.approx(2, rel=0.15)


def test_upsampled_rows_preserve_all_columns(spark):
    df = documents(spark, [(1, "w " * 97, "a"), (2, "w", "b")])
    mixed_df = apply_mix(df, assign_round_robin_weights(df), word_count("text"))
    assert_same_rows(mixed_df, df.collect() + df.where("doc_id = 2").collect() * 2)


def test_sources_with_invalid_weights_are_excluded_without_affecting_others(spark):
    source_weights = {
        "sound": 1.0,
        "nan": math.nan,
        "infinite": math.inf,
        "negative": -1.0,
        "null": None,
    }
    weights_df = make_df(
        spark,
        [{"source": s, "weight": w} for s, w in source_weights.items()],
        "source string, weight double",
    )
    df = documents(
        spark,
        [
            (n, "w " * (4 if source == "sound" else 1), source)
            for n, source in enumerate(source_weights)
        ],
    )
    plan_df = plan_mix(df, weights_df, word_count("text")).select(
        "source", "target", "copies"
    )
    assert_same_rows(
        plan_df,
        [("sound", 8.0, 2), *((source, 0.0, 0) for source in list(source_weights)[1:])],
    )


def test_empty_input_returns_no_rows(spark):
    df = documents(spark, [])
    assert (
        plan_mix(df, assign_round_robin_weights(df), word_count("text")).collect() == []
    )


def test_query_meets_targets_on_sample(spark):
    source_by_doc_id = dict(read_sample_rows("documents", "doc_id", "source"))
    result_rows = source_mixing(spark, sample_dir("sf0.01")).collect()
    assert sorted(row["doc_id"] for row in result_rows) == sorted(source_by_doc_id)
    assert_near_targets(
        [(source_by_doc_id[row["doc_id"]], *row[1:]) for row in result_rows]
    )
