"""Compare joins, ranking, typo search and connected components with naive versions, with a third of rows on one key."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_sorted_values,
    make_df,
    get_physical_plan,
)
from wastelens.operators.components import with_components
from wastelens.operators.cube import cube_with_distinct
from wastelens.operators.layout import ROWS_PER_TASK, cluster_evenly, small_splits
from wastelens.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    size_in_bytes,
)
from wastelens.operators.ranking import running_totals, top_rows
from wastelens.operators.typos import likely_corrections, typo_edges
from wastelens.sources.lake import write_and_read_back


def make_skewed_df(spark, hot_key: int | None = 0, num_rows: int = 12_000):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key).cast("long")).otherwise(
        F.col("id") % 4001
    )
    return spark.range(0, num_rows, 1, 8).withColumn("key", key)


def names(spark):
    return spark.range(0, 4000, 2).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )


def largest_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("abé🍡 ", k=rng.randint(3, 6))) for _ in range(250)}
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, 1, None])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = names(spark)
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_distributes_hot_key_with_duplicate_rows(
    spark, as_if_large, hot_key
):
    df = make_skewed_df(spark, hot_key).drop("id")
    lookup_df = names(spark)
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(df, lookup_df, ["key"])) < 1 / 4


def test_lookup_broadcasts_only_within_size_limit(spark, configure):
    size = size_in_bytes(names(spark))
    configure(BROADCAST_LIMIT_SETTING, str(size))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(make_skewed_df(spark), names(spark), ["key"])
    )
    configure(BROADCAST_LIMIT_SETTING, str(size - 1))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(make_skewed_df(spark), names(spark), ["key"])
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(("hot_key", "limit"), [(0, 9000), (None, 300)])
def test_lookup_is_exact_regardless_of_bloom_filter_size(
    spark, configure, how, hot_key, limit
):
    configure(BROADCAST_LIMIT_SETTING, str(limit))
    df = make_skewed_df(spark, hot_key)
    lookup_df = make_skewed_df(spark, None, 3000).select("key")
    actual_df = lookup_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df)


def test_size_in_bytes_includes_string_data(spark):
    assert (
        size_in_bytes(spark.range(3).select(F.repeat(F.lit("é"), 1000).alias("text")))
        > 6000
    )


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(make_skewed_df(spark), names(spark), ["key"], "full")


def test_large_load_uses_more_partitions_than_configured(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    df = spark.range(0, 4_000_000, 1, 8).select((F.col("id") % 400).alias("day"))
    sizes = collect_sorted_values(
        cluster_evenly(df, ["day"]).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(sizes) == 4_000_000
    assert max(sizes) < 1_500_000


def get_partition_sizes(df) -> list[int]:
    return collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_skewed_day_in_single_input_partition_is_split(spark, configure):
    configure("spark.sql.shuffle.partitions", "1")
    df = spark.range(0, 3_000_000, 1, 2).withColumn(
        "day", F.floor(F.col("id") / 1_500_000)
    )
    sizes = get_partition_sizes(cluster_evenly(df, ["day"]))
    assert sum(sizes) == 3_000_000
    assert max(sizes) <= ROWS_PER_TASK


def test_equal_sized_days_produce_balanced_partitions(spark):
    df = spark.range(0, 240_000, 1, 4).withColumn("day", F.col("id") % 24)
    assert get_partition_sizes(cluster_evenly(df, ["day"])) == [30_000] * 8


def test_clustering_preserves_duplicates_null_days_and_schema(spark):
    day = F.when(F.col("id") % 1000 == 0, 1).alias("day")
    df = spark.range(0, 120_000, 1, 6).select(
        F.lit("x").alias("a.b"), day, F.expr("map(1, 2)").alias("tags")
    )
    clustered_df = cluster_evenly(df, ["day"])
    assert clustered_df.schema == df.schema
    assert sorted(get_partition_sizes(clustered_df)) == [120, 39_960, 39_960, 39_960]


def test_stored_clustered_data_is_not_reshuffled(spark, tmp_path):
    df = spark.range(0, 240_000, 1, 4).withColumn(
        "day", F.least(F.col("id") % 48, F.lit(24))
    )
    clustered_df = cluster_evenly(df, ["day"])
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    stored_df = write_and_read_back(clustered_df, str(tmp_path / "arranged"))
    with small_splits(spark):
        reclustered_df = cluster_evenly(stored_df, ["day"])
        assert "Exchange" not in get_physical_plan(reclustered_df)
        assert sorted(get_partition_sizes(reclustered_df)) == sorted(
            get_partition_sizes(clustered_df)
        )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_single_window(spark, as_if_large, by):
    df = make_skewed_df(spark, hot_key=None).withColumn("amount", F.col("id") % 7 - 2)
    order = [F.desc("amount"), F.asc("id")]
    window = Window.partitionBy(*by)
    expected_df = df.select(
        "id", F.sum("amount").over(window.orderBy(*order)), F.sum("amount").over(window)
    )
    actual_df = running_totals(df, order, {"running": F.col("amount")}, by)
    assert_same_rows(actual_df.select("id", "running", "running_total"), expected_df)


def test_top_rows_applies_partial_limit_before_shuffle(spark):
    top_df = top_rows(make_skewed_df(spark), [F.desc("id")], 2, by=["key"])
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert_same_rows(top_df.filter(F.col("key") == 0), [(11_997, 0, 1), (11_994, 0, 2)])


@pytest.mark.parametrize("moduli", [[2], [2, 3, 4, 5]])
def test_cube_with_distinct_matches_builtin_cube(spark, moduli):
    keys = {f"by_{modulus}": F.nullifzero(F.hash("id") % modulus) for modulus in moduli}
    df = make_skewed_df(spark).withColumns(
        keys | {"key": F.nullif(F.col("key") % 500, F.lit(1))}
    )
    expected_df = df.cube(*keys).agg(
        F.grouping_id(), F.count_distinct("key"), F.count("*")
    )
    actual_df = cube_with_distinct(df.groupBy(*keys, "key").count(), list(keys), "key")
    assert_same_rows(
        actual_df.select(*keys, "grouping_id", "members", "count"), expected_df
    )


def chain(chance: random.Random) -> list[tuple[int, int]]:
    return list(itertools.pairwise(chance.sample(range(-200, 200), 400)))


def hub_and_scraps(chance: random.Random) -> list[tuple[int, int]]:
    random_edges = [(chance.randrange(200), chance.randrange(200)) for _ in range(120)]
    return [(-1, node) for node in range(-100, 0)] + random_edges + random_edges[:10]


@pytest.mark.parametrize("graph", [chain, hub_and_scraps, lambda _: []])
def test_components_match_brute_force_with_few_edges_per_task(
    spark, as_if_large, configure, graph
):
    edges = graph(random.Random(5))
    edges_df = make_df(
        spark, ({"a": a, "b": b} for a, b in edges), "a bigint, b bigint"
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    actual_df = with_components(
        spark.range(-200, 210).toDF("node"), edges_df, edges_per_merge=4
    )
    assert dict(actual_df.collect()) == brute_force_components(range(-200, 210), edges)


def test_typo_edges_yield_same_components_as_pairwise_comparison(spark):
    texts = random_texts(seed=1)
    nodes = range(len(texts))
    df = make_df(
        spark,
        ({"node": node, "text": texts[node]} for node in nodes),
        "node bigint, text string",
    )
    edges = typo_edges(df, "text").collect()
    pairs = [
        (a, b)
        for a, b in itertools.combinations(nodes, 2)
        if is_one_edit_apart(texts[a], texts[b])
    ]
    assert all(is_one_edit_apart(texts[a], texts[b]) for a, b in edges)
    assert brute_force_components(nodes, edges) == brute_force_components(nodes, pairs)


def test_typo_edge_count_is_linear_when_texts_differ_at_same_position(spark):
    rows = ({"node": n, "text": f"shop no. {chr(0x4E00 + n)}"} for n in range(2000))
    assert (
        typo_edges(make_df(spark, rows, "node bigint, text string"), "text").count()
        == 1999
    )


def test_correction_is_most_frequent_text_one_edit_away(spark):
    rng = random.Random(2)
    counts = {text: rng.choice([1, 2, 30, 45]) for text in random_texts(seed=2)}
    expected = {}
    for text, count in counts.items():
        candidates = [
            (n, other)
            for other, n in counts.items()
            if is_one_edit_apart(text, other) and n >= 20 * count
        ]
        if candidates:
            expected[text] = max(candidates)[1]
    df = make_df(
        spark,
        ({"text": text, "count": n} for text, n in counts.items()),
        "text string, count bigint",
    )
    assert dict(likely_corrections(df, "text", min_ratio=20).collect()) == expected
