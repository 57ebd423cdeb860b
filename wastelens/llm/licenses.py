"""Detect license names and notices by diagonal voting, using only built-in DataFrame functions.

Each sliding word k-gram in the corpus is joined on its hash to its occurrences in the templates. A hit votes for
a diagonal: its position in the text minus its position in the template. All hits of an exact copy fall on one
diagonal, and each inserted or deleted word shifts the later hits to an adjacent one. Nearby diagonals are
therefore merged, and the resulting candidate span is verified against the actual words.

The texts are read once, and only the hits are shuffled.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wastelens.llm.license_templates import TEMPLATES, Template
from wastelens.scratch import materialize

# The templates are broadcast, so their size is limited.
MAX_TEMPLATE_WORDS = 200_000

# Matches runs of digits, letters and non-ASCII characters in lowercased text.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TEMPLATE_COLUMNS = ("template", "label", "exact", "template_words", "k")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 5,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched license ``spans``, in text order, for each document.

    Each span has ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``label``, the ``template``
    index, and a ``score``: the fraction of words verified to match in order between the span and the template.
    Every occurrence of an exact template is reported, including overlaps. Fuzzy matches must reach ``min_score``
    and tolerate up to ``max_drift`` consecutive inserted or deleted words. Where they overlap, the highest score
    wins, with ties going to the earlier template. A template shorter than ``k`` words is matched using n-grams of
    its own length.

    Only A to Z are lowercased. Null and empty texts have no words or spans, and long texts are never truncated.
    Null ids are preserved, and each duplicate row gets its own result. Other columns are dropped.
    Empty input produces empty output.
    """
    template_index, ngram_sizes = _build_template_index(
        documents.sparkSession, templates, k
    )
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    ngrams = _explode_ngrams(
        texts.withColumn("n_words", F.size("words").cast("long")), ngram_sizes
    )
    # Always keep each document's first n-gram so that documents without hits still appear in the output.
    is_first_ngram = (F.zeroifnull("position") == 0) & (F.col("k") == ngram_sizes[0])
    is_match = F.slice(
        F.array(*(f"gram.{i}" for i in range(ngram_sizes[-1]))), 1, F.col("k")
    ) == F.col("expected")
    hits = materialize(
        ngrams.join(F.broadcast(template_index.drop("k")), "hash", "left")
        .filter(is_first_ngram | F.col("template").isNotNull())
        .withColumns({"opens": is_first_ngram, "same": is_match})
        .drop("hash", "gram", "expected")
    )
    candidates = _merge_diagonals(
        _group_hits_by_diagonal(hits.dropna(subset="template").repartition("row")),
        max_drift,
    )
    spans = _resolve_overlaps(_verify_candidates(candidates, min_score))
    doc_spans = spans.groupBy("row").agg(
        F.sort_array(
            F.collect_list(F.struct("start", "end", "label", "template", "score"))
        ).alias("spans")
    )
    all_docs = (
        hits.filter("opens")
        .select("row", "doc_id", "n_words")
        .repartition("row")
        .distinct()
    )
    return all_docs.join(doc_spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> tuple[DataFrame, list[int]]:
    """Return a lookup table with one row per template n-gram, and the sorted n-gram sizes in use."""
    rows = []
    for index, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text.translate(_LOWER_CASE))
        metadata = (
            index,
            template.label,
            template.exact,
            len(words),
            min(k, len(words)),
        )
        rows.append({**dict(zip(_TEMPLATE_COLUMNS, metadata)), "words": words})
    word_counts = [row["template_words"] for row in rows]
    if min(word_counts, default=0) == 0 or sum(word_counts) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Each template needs a word, and all together may have {MAX_TEMPLATE_WORDS} at most"
        )

    schema = "array<struct<template int, label string, exact boolean, template_words int, k int, words array<string>>>"
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )
    ngram_sizes = sorted({row["k"] for row in rows})
    ngrams = _explode_ngrams(templates_df.withColumnRenamed("k", "own_k"), ngram_sizes)
    is_valid = (F.col("k") == F.col("own_k")) & (
        F.col("position") + F.col("k") <= F.col("template_words")
    )
    expected = F.slice(
        F.array(*(f"gram.{i}" for i in range(ngram_sizes[-1]))), 1, F.col("k")
    ).alias("expected")
    return (
        ngrams.filter(is_valid).select(
            "hash", *_TEMPLATE_COLUMNS, F.col("position").alias("place"), expected
        ),
        ngram_sizes,
    )


def _explode_ngrams(texts: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and n-gram size ``k``, with its ``gram`` and ``hash``."""
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(str(i))
        for i in range(ngram_sizes[-1])
    ]
    other_columns = [name for name in texts.columns if name != "words"]
    hashes = [
        F.struct(
            F.lit(k).alias("k"),
            F.xxhash64(F.lit(k), *(f"gram.{i}" for i in range(k))).alias("hash"),
        )
        for k in ngram_sizes
    ]
    exploded = texts.select(
        *other_columns,
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "gram"),
    )
    return exploded.select("*", F.inline(F.array(*hashes)))


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect the ``hits`` on each diagonal, at most one per template n-gram.

    Single-hit diagonals are dropped as noise unless the template has only one n-gram.
    """
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    diagonals = hits.groupBy("row", *_TEMPLATE_COLUMNS, diagonal).agg(
        F.collect_list(F.struct("position", "place", "same")).alias("hits")
    )
    return diagonals.filter(
        F.size("hits") >= F.least(F.lit(2), F.col("template_words") - F.col("k") + 1)
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into one row per band, with hits sorted by text position."""
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(window)
    is_new_band = (
        F.col("exact") | (drift > max_drift) | (drift >= F.col("template_words"))
    )
    bands = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    return bands.groupBy("row", *_TEMPLATE_COLUMNS, "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verify_candidates(candidates: DataFrame, min_score: float) -> DataFrame:
    """Drop hash collisions, score candidates by the words that match the template in order, and filter by score."""
    k = F.col("k")

    def make_state(text_end: Column, template_end: Column, matched: Column) -> Column:
        return F.struct(
            text_end.alias("end"), template_end.alias("place"), matched.alias("matched")
        )

    def extend_alignment(acc: Column, hit: Column) -> Column:
        text_end = hit["position"] + k
        template_end = hit["place"] + k
        new_matches = F.least(text_end - acc["end"], template_end - acc["place"], k)
        return F.when(
            new_matches > 0,
            make_state(text_end, template_end, acc["matched"] + new_matches),
        ).otherwise(acc)

    aligned = candidates.withColumn(
        "hits", F.filter("hits", lambda hit: hit["same"])
    ).select(
        "row",
        *_TEMPLATE_COLUMNS,
        F.get("hits", 0)["position"].alias("start"),
        F.aggregate(
            "hits", make_state(F.lit(0), F.lit(0), F.lit(0)), extend_alignment
        ).alias("walk"),
    )
    score = F.col("walk.matched") / F.greatest(
        "template_words", F.col("walk.end") - F.col("start")
    )
    scored = aligned.select("*", "walk.end", score.alias("score"))
    return scored.filter(
        F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(min_score)
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Keep only the best of overlapping fuzzy matches, since related licenses have nearly identical notices."""
    window = Window.partitionBy("row", "exact").orderBy("start", "template")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    overlap_groups = spans.withColumn(
        "apart", F.col("start") >= prev_max_end
    ).withColumn("site", F.count_if("apart").over(window))
    rank = F.row_number().over(
        Window.partitionBy("row", "exact", "site").orderBy(F.desc("score"), "template")
    )
    return overlap_groups.withColumn("rank", rank).filter(
        F.col("exact") | (F.col("rank") == 1)
    )
