"""Topic extraction from the notes that collectors write about labels.

Most notes are a stock phrase with an added remark or typo, so notes are first grouped by their base phrase.
The most frequent mutually dissimilar phrases then seed the topics, and each phrase is assigned to the most
similar seed. Phrases that match no seed, and clusters too small to be a topic, are counted as "other".
"""

import json
import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import commonest, item_count, percent, sum_columns
from wastelens.functions.text import fold, words
from wastelens.operators.components import with_components
from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import top_rows
from wastelens.scratch import materialize

OTHER_TOPIC = -1
# Minimum cosine similarity between term sets for two phrases to count as similar.
MIN_SIMILARITY = 0.5
# Minimum topic size, as a share of the items that have a note.
MIN_TOPIC_SHARE = 0.005
# Seed candidates collected per batch for each requested topic, most frequent first.
CANDIDATES_PER_TOPIC = 50
# A term is listed for a topic if it reaches at least this share of the topic's highest term score.
DISTINCTIVE_TERM_SHARE = 0.25


def extract_note_topics(raw: DataFrame, topics: int = 20, terms: int = 5) -> DataFrame:
    """Return up to ``topics`` topics with their top terms, most frequent note, note and item counts, and share.

    ``topic`` ranks the topics by descending size. Unassigned notes go into an extra row flagged ``other``,
    so every item with a non-blank note is counted exactly once.
    """
    notes = cluster_notes(raw, topics)
    topic_stats = notes.groupBy("cluster").agg(
        commonest(F.col("note"), F.col("items")).alias("example"),
        F.count("*").alias("notes"),
        *sum_columns("items")
    )
    global_window = Window.partitionBy()
    is_other = F.col("cluster") == OTHER_TOPIC
    return topic_stats.join(_distinctive_terms(notes, terms), "cluster", "left").select(
        F.row_number()
        .over(global_window.orderBy(is_other, F.desc("items"), "example"))
        .alias("topic"),
        is_other.alias("other"),
        F.coalesce("top_terms", F.array()).alias("top_terms"),
        "example",
        "notes",
        "items",
        percent(F.col("items"), F.sum("items").over(global_window)).alias("percent"),
    )


def cluster_notes(raw: DataFrame, topics: int) -> DataFrame:
    """Return each distinct ``note`` with its ``items`` count, ``terms`` and topic ``cluster``."""
    spellings = (
        raw.dropna(subset=["label_explanation"])
        .groupBy("label_explanation")
        .agg(item_count())
    )
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    notes = materialize(
        spellings.groupBy(fold(F.col("label_explanation")).alias("note"))
        .agg(*sum_columns("items"))
        .withColumns(
            {
                "terms": F.array_except(words(F.col("note")), stop_words),
                "node": F.xxhash64("note"),
            }
        )
    ).filter(F.col("note") != "")
    notes = materialize(with_components(notes, _variant_edges(notes)))
    canonical_terms = F.max_by("terms", F.struct("items", "node"))
    phrases = notes.groupBy("component").agg(
        *sum_columns("items"), canonical_terms.alias("terms")
    )
    return lookup_join(
        notes, _cluster_phrases(materialize(phrases), topics), ["component"]
    )


def _variant_edges(notes: DataFrame) -> DataFrame:
    """Link each note ``a`` to the note ``b`` chosen by a weighted vote of its terms. Self-loops are possible.

    Each term votes for the most frequent note containing it, weighted by the share of its occurrences that are
    repeats of that note. Terms from a remark added to many phrases therefore have little weight, and a note
    that occurs only once receives no votes.
    """
    note_terms = notes.select("node", "items", F.explode("terms").alias("term"))
    term_votes = note_terms.groupBy("term").agg(
        commonest(F.col("node"), F.col("items")).alias("b"),
        ((F.max("items") - 1) / F.sum("items")).alias("vote"),
    )
    return (
        lookup_join(note_terms, term_votes.filter(F.col("vote") > 0), ["term"], "inner")
        .groupBy(F.col("node").alias("a"), "b")
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .groupBy("a")
        .agg(commonest(F.col("b"), F.col("votes")).alias("b"))
    )


def _cluster_phrases(phrases: DataFrame, topics: int) -> DataFrame:
    """Map each phrase's ``component`` to a ``cluster``: the index of its most similar seed, or ``OTHER_TOPIC``."""
    seeds = F.from_json(
        F.lit(json.dumps(_select_cluster_seeds(phrases, topics))),
        "array<array<string>>",
    )

    def score_seed(seed_terms: Column, index: Column) -> Column:
        overlap = F.size(F.array_intersect(seed_terms, "terms"))
        cosine = F.try_divide(
            overlap, F.sqrt(F.size(seed_terms).cast("double") * F.size("terms"))
        )
        return F.struct(cosine.alias("cosine"), (-index).alias("rank"))

    best_match = F.array_max(F.transform(seeds, score_seed))
    cluster = F.when(
        best_match["cosine"] >= MIN_SIMILARITY, -best_match["rank"]
    ).otherwise(OTHER_TOPIC)
    assigned = materialize(
        phrases.select("component", "items", cluster.alias("cluster"))
    )
    sizes = dict(assigned.groupBy("cluster").agg(F.sum("items")).collect())
    topic_ids = [
        cluster_id
        for cluster_id, size in sizes.items()
        if size >= MIN_TOPIC_SHARE * sum(sizes.values())
    ]
    cluster = F.when(F.col("cluster").isin(topic_ids), F.col("cluster")).otherwise(
        OTHER_TOPIC
    )
    return assigned.select("component", cluster.alias("cluster"))


def _select_cluster_seeds(phrases: DataFrame, topics: int) -> list[list[str]]:
    """Greedily select up to ``topics`` mutually dissimilar phrases, most frequent first, and return their terms.

    Each batch excludes phrases similar to an existing seed, so it yields at least one new seed and at most
    ``topics`` batches are needed.
    """
    candidates = phrases.filter(F.size("terms") > 0)
    batch_size = topics * CANDIDATES_PER_TOPIC
    seeds: list[list[str]] = []
    while len(seeds) < topics:
        batch = (
            candidates.orderBy(F.desc("items"), "component").limit(batch_size).collect()
        )
        for row in batch:
            terms = set(row["terms"])
            if len(seeds) < topics and all(
                len(terms.intersection(seed))
                < MIN_SIMILARITY * math.sqrt(len(terms) * len(seed))
                for seed in seeds
            ):
                seeds.append(row["terms"])
                candidates = candidates.filter(_is_dissimilar_to(row["terms"]))
        if len(batch) < batch_size:
            break
    return seeds


def _is_dissimilar_to(seed_terms: list[str]) -> Column:
    """Return whether the cosine similarity of a phrase's ``terms`` to the seed is below ``MIN_SIMILARITY``."""
    overlap = F.size(
        F.array_intersect(
            F.from_json(F.lit(json.dumps(seed_terms)), "array<string>"), "terms"
        )
    )
    return overlap < MIN_SIMILARITY * F.sqrt(
        F.size("terms").cast("double") * len(seed_terms)
    )


def _distinctive_terms(notes: DataFrame, limit: int) -> DataFrame:
    """Return the terms that are frequent within each cluster and rare outside it."""
    term_counts = (
        notes.withColumn("term", F.explode("terms"))
        .groupBy("cluster", "term")
        .agg(*sum_columns("items"))
    )
    cluster_share = F.col("items") / F.sum("items").over(Window.partitionBy("term"))
    scored = term_counts.withColumn("score", F.col("items") * cluster_share)
    ranked_terms = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    return (
        top_rows(scored, [F.desc("score"), F.asc("term")], limit, by=["cluster"])
        .withColumn("best", F.max("score").over(Window.partitionBy("cluster")))
        .filter(F.col("score") >= DISTINCTIVE_TERM_SHARE * F.col("best"))
        .groupBy("cluster")
        .agg(ranked_terms.alias("top_terms"))
    )
