"""Tests for clustering, product families, topics and frequent itemsets on sample data and known synthetic patterns."""

import datetime as dt
import itertools
import random
import time

import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted_values,
    connect_duckdb,
    make_df,
    make_item,
    processed,
    sample_dir,
)
from wastelens.mining import queries
from wastelens.mining.families import assign_product_families, top_families
from wastelens.mining.hotspots import find_hotspots
from wastelens.mining.product_sets import find_frequent_itemsets
from wastelens.mining.retailer_names import cluster_names
from wastelens.mining.segments import SHARE_COLUMNS, segment_retailers
from wastelens.mining.topics import cluster_notes, extract_note_topics
from wastelens.sources.tables import processed_items, raw_items


def test_retailer_typos_cluster_transitively_except_for_short_names(spark):
    typo_chain = ["b" * length + "a" * (60 - length) for length in range(61)]
    names = [*typo_chain, typo_chain[30].upper(), "abcdefg", "abcdefh", "abcdefgh"]
    clusters_df = cluster_names(
        make_df(spark, [make_item(retailer_detail=name) for name in names])
    )
    assert_same_rows(
        clusters_df.select("cluster_name", "cluster_names", "cluster_rows").distinct(),
        [
            (typo_chain[30], 61, 62),
            ("abcdefg", 1, 1),
            ("abcdefh", 1, 1),
            ("abcdefgh", 1, 1),
        ],
    )


def test_hotspots_connect_diagonally_but_not_across_sparse_cells_or_antimeridian(spark):
    def make_cell_rows(lat: int, lon: int, count: int = 2) -> list[dict]:
        return [
            make_item(
                collection_lat=(lat + 0.5) / 1000,
                collection_long=min((lon + 0.5) / 1000, 180),
            )
        ] * count

    diagonal_rows = [
        row for step in range(-20, 20) for row in make_cell_rows(step, -step)
    ]
    rows = (
        diagonal_rows
        + make_cell_rows(20, -20, count=1)
        + make_cell_rows(21, -21)
        + make_cell_rows(5000, 180_000)
        + make_cell_rows(5001, -180_000)
    )
    hotspots_df = find_hotspots(processed(spark, rows), min_items=2)
    assert_same_rows(
        hotspots_df.select("hotspot_lat", "hotspot_long", "hotspot_cells").distinct(),
        [(-20, 20, 40), (21, -21, 1), (5000, 180_000, 1), (5001, -180_000, 1)],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(4)
    baskets = [set(rng.sample("ABCDEFG", rng.randint(1, 7))) for _ in range(40)]
    rows = [
        make_item(
            date_collected=str(dt.date(2024, 1, 1) + dt.timedelta(day)),
            food_detail=product,
        )
        for day, basket in enumerate(baskets)
        for product in [*basket, *basket, None]
    ]
    combinations = (
        list(c) for size in range(2, 8) for c in itertools.combinations("ABCDEFG", size)
    )
    support_counts = [
        (products, sum(basket >= set(products) for basket in baskets))
        for products in combinations
    ]
    itemsets_df = find_frequent_itemsets(processed(spark, rows), min_hauls=9).select(
        "products", "hauls"
    )
    assert_same_rows(
        itemsets_df,
        [(products, count) for products, count in support_counts if count >= 9],
    )


def test_family_groups_brand_flavour_pack_and_typo_variants(spark):
    families = {
        "Yogurt": ["yogurt"] * 45
        + ["Acme low-fat YOGURT, twin pack", "plain yogurt", "acme yogrt", "yogurts"],
        "Salad Bowl": ["salad bowl"] * 30 + ["chicken salad bowl", "saladbowl"],
        "Rice": ["rice"] * 47,
        "Rice Cakes": ["rice cakes"] * 3 + ["acme rice cakes"],
        "Ham": ["ham"] * 9,
        "Jam": ["jam"] * 2,
        "?": ["?"],
    }
    items_df = processed(
        spark,
        [
            make_item(food_detail=name)
            for names in families.values()
            for name in [*names, None]
        ],
    )
    families_df = (
        assign_product_families(items_df).select("family", "family_items").distinct()
    )
    assert dict(families_df.collect()) == {
        family: len(names) for family, names in families.items()
    }
    assert_same_rows(
        top_families(items_df, limit=2),
        [(1, "Yogurt", 5, 49, 122.5), (2, "Rice", 1, 47, 117.5)],
    )


def test_family_matches_any_name_segment_and_preserves_spelling(spark):
    standalone_names = [
        "yogurt",
        "sandwich",
        *["ham"] * 9,
        "twin pack",
        "mac & cheese",
        '9" pie',
        "acme",
    ]
    expected = {
        "Acme (organic) Yogurt": "Yogurt",
        "Ham, Egg And Cheese Sandwich": "Sandwich",
        "Yogurt, Twin Pack": "Yogurt",
        "Tuna Mac & Cheese (large)": "Mac & Cheese",
        'Frozen, Seeded 9" Pie': '9" Pie',
        "Odd Thing, Twin Pack": "Odd Thing",
    }
    items_df = processed(
        spark,
        [
            make_item(food_detail=name)
            for name in [*standalone_names, *expected, *["ham, twin pack"] * 60]
        ],
    )
    assert (
        expected.items()
        <= dict(
            assign_product_families(items_df).select("food_detail", "family").collect()
        ).items()
    )


def test_very_long_names_one_edit_apart_cluster_within_time_limit(spark):
    long_name = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    names = [long_name, long_name[:70_000] + long_name[70_001:], "xx" + long_name[2:]]
    start_time = time.monotonic()
    clusters_df = cluster_names(
        make_df(spark, [make_item(retailer_detail=name) for name in names])
    )
    assert collect_sorted_values(clusters_df, "cluster_names") == [1, 2, 2]
    assert time.monotonic() - start_time < 120


def test_assigns_family_to_very_long_product_name(spark):
    long_name = " ".join(f"word{i}" for i in range(40_000)) + " yogurt"
    items_df = processed(
        spark, [make_item(food_detail=name) for name in ("yogurt", "yogurt", long_name)]
    )
    assert collect_sorted_values(assign_product_families(items_df), "family") == [
        "Yogurt",
        "Yogurt",
    ]


def test_recovers_known_topics_despite_shared_suffixes(spark):
    phrase_counts = {
        "ink on the lid is faint": 30,
        "markdown tag, half price": 20,
        "étiquette décollée depuis hier": 10,
    }
    notes = [
        note
        for phrase, count in phrase_counts.items()
        for note in [phrase] * count + [f"{phrase}; wet", f"{phrase.upper()}\nDENTED"]
    ]
    raw_df = make_df(
        spark, [make_item(label_explanation=note) for note in [*notes, None, " "]]
    )
    topics = extract_note_topics(raw_df, topics=3, terms=3).orderBy("topic").collect()
    assert [(row["example"], row["items"]) for row in topics] == [
        (phrase, n + 2) for phrase, n in phrase_counts.items()
    ]
    assert topics[0]["top_terms"] == ["faint", "ink", "lid"]


def test_unique_notes_are_clustered_by_vocabulary(spark):
    vocabularies = [
        "ink faint smudged blurred pale print",
        "sticker price markdown sale discount tag",
    ]
    notes = [
        " ".join(combination)
        for words in vocabularies
        for combination in itertools.combinations(words.split(), 4)
    ]
    topics = extract_note_topics(
        make_df(spark, [make_item(label_explanation=note) for note in notes]),
        topics=2,
        terms=6,
    ).collect()
    assert sorted((sorted(row["top_terms"]), row["items"]) for row in topics) == [
        (sorted(words.split()), 15) for words in vocabularies
    ]


def test_finds_rare_topic_despite_many_variants_of_dominant_topic(spark):
    notes = [f"ink faint smudged lot{n}" for n in range(1100)] * 3 + [
        f"price sticker tag{n}" for n in range(30)
    ] * 2
    topics_df = extract_note_topics(
        make_df(spark, [make_item(label_explanation=note) for note in notes])
    )
    assert_same_rows(
        topics_df.select("other", "notes", "items"),
        [(False, 1100, 3300), (False, 30, 60)],
    )


def test_sample_notes_with_suffixes_cluster_with_their_base_phrase(spark):
    notes_df = cluster_notes(raw_items(spark, sample_dir("sf0.01")), topics=20)
    cluster_by_note = dict(notes_df.select("note", "cluster").collect())
    base_phrase_by_note = {
        note: note.partition("; ")[0]
        for note in cluster_by_note
        if note.count("; ") == 1
    }
    assert all(
        cluster_by_note[note] == cluster_by_note[phrase]
        for note, phrase in base_phrase_by_note.items()
    )
    assert (
        len({cluster_by_note[note] for note in base_phrase_by_note})
        == len(set(base_phrase_by_note.values()))
        > 10
    )


@pytest.mark.parametrize("count", [30, 3000])
def test_outlier_notes_do_not_change_sample_topics(spark, count):
    sample_df = raw_items(spark, sample_dir("sf0.01"))
    outliers_df = make_df(
        spark,
        [
            make_item(label_explanation=f"alpha{n} beta{n} gamma{n}")
            for n in range(count)
        ],
    )
    topics = (
        extract_note_topics(sample_df.union(outliers_df))
        .orderBy("topic")
        .select("other", "example", "items")
        .collect()
    )
    assert (
        topics[:-1]
        == extract_note_topics(sample_df)
        .orderBy("topic")
        .select("other", "example", "items")
        .collect()
    )
    assert len(topics) == 17 and (topics[-1]["other"], topics[-1]["items"]) == (
        True,
        count,
    )


def test_each_note_is_counted_in_exactly_one_topic(spark, data_dir):
    note_count_query = connect_duckdb(data_dir).sql(
        r"SELECT count(*) FROM waste_raw WHERE regexp_matches(label_explanation, '\S')"
    )
    assert (
        sum(
            collect_sorted_values(
                queries.label_explanation_topics(spark, data_dir), "items"
            )
        )
        == note_count_query.fetchall()[0][0]
    )


def test_segments_have_low_variance_and_are_independent_of_partitioning(spark):
    data_dir = sample_dir("sf0.01")
    segments_df = queries.retailer_segments(spark, data_dir)
    segments_pdf = segments_df.toPandas()
    shares = segments_pdf[list(SHARE_COLUMNS)]
    within_cluster_sse = (
        ((shares - shares.groupby(segments_pdf["segment"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments_pdf["segment"]) == set(range(5))
    assert segments_pdf["items"].min() >= 20 and shares.sum(
        axis=1
    ).to_numpy() == pytest.approx(1)
    assert within_cluster_sse <= 0.35 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert_same_rows(
        segment_retailers(processed_items(spark, data_dir).repartition(5)), segments_df
    )


@pytest.mark.parametrize("retailers", [0, 1, 2])
def test_handles_fewer_retailers_than_segments(spark, retailers):
    rows = [make_item(retailer_detail=f"Shop {i}") for i in range(retailers)] * 20
    assert (
        collect_sorted_values(segment_retailers(processed(spark, rows)), "segment")
        == [0] * retailers
    )


def test_distinct_feature_vectors_get_own_segments_when_fewer_than_k(spark):
    food_types = ["perishable", "packaged", "packaged"]
    rows = [
        make_item(retailer_detail=f"Shop {i}", food_type=food_type)
        for i, food_type in enumerate(food_types)
    ] * 20
    segment_by_retailer = dict(
        segment_retailers(processed(spark, rows))
        .select("retailer_detail", "segment")
        .collect()
    )
    assert (
        segment_by_retailer["Shop 0"]
        != segment_by_retailer["Shop 1"]
        == segment_by_retailer["Shop 2"]
    )
