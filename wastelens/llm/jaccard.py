"""Document similarity self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Compute a MinHash signature for each distinct text and split it into enough bands to reach the target recall.
2. Shuffle on the band hashes to find the *buckets*: texts that match on an entire band.
3. Assign texts that share buckets to the same block, and pair two blocks if any bucket spans them. Near-duplicates
   match on most bands, so each text is shuffled for verification about once instead of once per band.
4. Verify each block pair on the full n-gram sets, so no link is below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    is_run_start,
    concat_ranges,
    split_text_batches,
)
from wastelens.llm.linking import (
    BLOCK_ITEMS,
    make_block_id,
    collapse_exact_duplicates,
    compare_block_pairs,
    assign_components,
    digest,
    build_duplicate_groups,
)
from wastelens.llm.words import combine_hashes, hash_strings, ngram_hashes, split_words
from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize

_SIGNATURE_BATCH_BYTES = 512 * 1024
_NGRAMS_PER_PRODUCT = 1024
# With this many slices or more, an all-pairs comparison costs more than a second pass.
_LARGE_GROUP_SLICES = 6
_UNKNOWN_CLUSTER = -1


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for MinHash near-duplicate detection.

    Texts are linked if their similarity is at least ``threshold``. A pair exactly at the threshold is found with
    probability ``recall``; more similar pairs are far less likely to be missed. A block holds about
    ``block_items`` texts or ``block_ngrams`` n-grams.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 300
    seed: int = 0
    block_items: int = BLOCK_ITEMS
    block_ngrams: int = 1_500_000

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the target recall, using the most rows to reduce false positives."""
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            bands = (
                1
                if match_prob == 1
                else math.ceil(
                    math.log1p(-self.recall) / math.log1p(-max(match_prob, 1e-99))
                )
            )
            if bands * rows <= self.max_hashes:
                return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_by_jaccard(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``class_id`` is the minimum id in the document's connected component.

    Texts are split on ASCII whitespace and lowercased. A text shorter than one n-gram is treated as a single n-gram,
    and a null text or one without words matches nothing. Texts are never truncated. Duplicate rows link to each
    other and each get an output row. Null ids are included, and a cluster with only null ids has a null id.
    Other columns are dropped. Empty input produces empty output.
    """
    groups = _find_duplicate_groups(documents, settings, count_links=True)
    return lookup_join(
        documents.select("doc_id", digest("text")), groups, ["digest"]
    ).select(
        "doc_id",
        F.coalesce("least_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep exactly one full row per ``cluster_by_jaccard`` cluster, choosing the minimum id (nulls last).

    Links are not counted, so texts already known to be in the same cluster are not compared further. The cost of
    a large near-duplicate group therefore scales with its size rather than its number of pairs.
    """
    duplicate_ids = (
        documents.groupBy(F.col("doc_id").cast("long").alias("id"))
        .count()
        .filter(F.col("count") > 1)
    )
    groups = _find_duplicate_groups(documents, settings, count_links=False)
    canonical_id = F.when(
        F.col("digest") == F.col("keeper"), F.struct(F.col("least_id").alias("id"))
    ).alias("stays")
    duplicate_flags = duplicate_ids.select(
        F.struct("id").alias("stays"), F.lit(True).alias("repeated")
    )
    dedup_lookup = materialize(
        lookup_join(
            groups.select("digest", "n_links", canonical_id), duplicate_flags, ["stays"]
        )
    )

    records = documents.select(F.struct("*").alias("record"), digest("text"))
    is_canonical = F.col("stays") == F.struct(
        F.col("record.doc_id").cast("long").alias("id")
    )
    retained = lookup_join(records, dedup_lookup, ["digest"]).filter(
        F.isnull("n_links") | (is_canonical & F.isnull("repeated"))
    )
    # Rows can tie only when the canonical id is duplicated, so only those need dropDuplicates.
    tied_rows = lookup_join(
        records, dedup_lookup.filter("repeated"), ["digest"], "inner"
    ).filter(is_canonical)
    return retained.select("record.*").union(
        tied_rows.dropDuplicates(["digest"]).select("record.*")
    )


def _find_duplicate_groups(
    documents: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), digest("text"), "text")
    items = collapse_exact_duplicates(_compute_lsh_bands(texts, settings), "doc_id")
    bucket_entries = items.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket")
    )
    collisions = materialize(
        lookup_join(bucket_entries, shared_buckets, ["bucket"], "left_semi")
    )
    blocks = _assign_blocks(
        _assign_blocking_keys(items, collisions).withColumn(
            "known_class", F.lit(_UNKNOWN_CLUSTER)
        ),
        settings,
    )

    def meets_threshold(left: pa.Table, right: pa.Table) -> np.ndarray:
        return (
            compute_jaccard_similarities(
                left["text"], right["text"], settings.ngram_words
            )
            >= settings.threshold
        )

    def verify_pairs(members: DataFrame, block_pairs: DataFrame) -> DataFrame:
        candidates = members.select("digest", "first_id", "block", "node", "copies")
        candidate_texts = lookup_join(texts, candidates, ["digest"], "inner").filter(
            F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
        return compare_block_pairs(
            candidate_texts.select("block", "node", "copies", "text").dropDuplicates(
                ["node"]
            ),
            block_pairs,
            meets_threshold,
        )

    skewed_groups = blocks.filter(F.col("slices") >= _LARGE_GROUP_SLICES)
    if count_links or skewed_groups.isEmpty():
        return build_duplicate_groups(
            items, verify_pairs(blocks, _build_block_pairs(collisions, blocks))
        )

    # Comparing each slice of a skewed group with its first slice connects most of the group.
    seed_pairs = skewed_groups.select(
        F.col("first_block").alias("left"), F.col("block").alias("right")
    ).distinct()
    seed_edges = materialize(verify_pairs(skewed_groups, seed_pairs))
    blocks = _assign_blocks(
        _assign_known_clusters(blocks, seed_edges, settings.block_items), settings
    )
    return build_duplicate_groups(
        items,
        seed_edges.union(verify_pairs(blocks, _build_block_pairs(collisions, blocks))),
    )


def _compute_lsh_bands(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Replace ``text`` with its ``ngrams`` count and ``bands`` hashes, dropping texts without words."""
    num_bands, band_size = settings.banding()
    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=num_bands * band_size, dtype=np.uint32
        )
        | 1
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SIGNATURE_BATCH_BYTES):
            hashes, offsets = ngrams(batch["text"], settings.ngram_words)
            sizes = np.diff(offsets)
            starts, hashes32 = offsets[:-1][sizes > 0], hashes.astype(np.uint32) | 1
            signatures = np.stack(
                [
                    np.minimum.reduceat(hashes32 * multiplier, starts)
                    for multiplier in multipliers
                ],
                axis=1,
            )
            band_hashes = combine_hashes(
                np.tile(np.arange(num_bands), len(starts)),
                *signatures.reshape(-1, band_size).T,
            )
            output = (
                batch.drop_columns("text")
                .append_column("ngrams", pa.array(sizes))
                .filter(sizes > 0)
            )
            yield output.append_column(
                "bands",
                to_list_array(
                    np.arange(len(starts) + 1) * num_bands, band_hashes.view(np.int64)
                ),
            )

    return texts.mapInArrow(
        hash_batches,
        texts.drop("text").schema.toDDL() + ", ngrams long, bands array<long>",
    )


def _assign_blocking_keys(items: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return colliding items with a blocking key, ``home``: the minimum bucket of any item they collide with."""
    node_buckets = collisions.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets")
    )
    bucket_keys = node_buckets.select(
        F.explode("buckets").alias("bucket"), F.array_min("buckets").alias("home")
    )
    node_keys = lookup_join(
        collisions,
        bucket_keys.groupBy("bucket").agg(F.min("home").alias("home")),
        ["bucket"],
    )
    return items.drop("bands").join(
        node_keys.groupBy("node").agg(F.min("home").alias("home")), "node"
    )


def _assign_known_clusters(
    members: DataFrame, edges: DataFrame, min_items: int
) -> DataFrame:
    """Set ``known_class`` for members of connected components with at least ``min_items`` nodes."""
    components = materialize(assign_components(edges.select("node").distinct(), edges))
    large_components = (
        components.groupBy("component").count().filter(F.col("count") >= min_items)
    )
    clustered_nodes = lookup_join(
        components, large_components, ["component"], "left_semi"
    )
    return members.join(clustered_nodes, "node", "left").withColumn(
        "known_class", F.coalesce("component", "known_class")
    )


def _assign_blocks(items: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Split the items of each blocking key and known cluster into ``slices``, one ``block`` per slice.

    Any block assignment would produce the same links. This one keeps the number of block pairs low.
    """
    items = materialize(items.drop("slices"))
    keys = ["home", "known_class"]
    blocks_needed = F.greatest(
        F.count("*") / settings.block_items, F.sum("ngrams") / settings.block_ngrams
    )
    sliced = lookup_join(
        items, items.groupBy(*keys).agg(F.ceil(blocks_needed).alias("slices")), keys
    )
    slice_ids = {"block": F.pmod("digest.low", "slices"), "first_block": F.lit(0)}
    return materialize(
        sliced.withColumns(
            {name: make_block_id(F.xxhash64(*keys), n) for name, n in slice_ids.items()}
        )
    )


def _build_block_pairs(collisions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return block pairs, including self-pairs, that share a bucket and are not known to be in the same cluster."""
    bucket_blocks = materialize(
        collisions.join(blocks, "node")
        .select("bucket", "known_class", "block")
        .distinct()
    )
    right = bucket_blocks.toDF("bucket", "other_class", "right")
    # Pair the clusters first to avoid enumerating the block pairs within one large cluster.
    needs_comparison = (F.col("known_class") != F.col("other_class")) | (
        F.col("known_class") == _UNKNOWN_CLUSTER
    )
    left = (
        bucket_blocks.withColumnRenamed("block", "left")
        .join(right.drop("right").distinct(), "bucket")
        .filter(needs_comparison)
    )
    pairs = left.join(right, ["bucket", "other_class"])
    return (
        pairs.filter(F.col("left") <= F.col("right")).select("left", "right").distinct()
    )


def ngrams(texts: pa.Array | pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all n-gram hashes, including duplicates, and each text's offsets into it."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that a short one still yields a single n-gram.
    padded_offsets = lengths_to_offsets(lengths + n - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hash_strings(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    return ngram_hashes(padded, n)[
        concat_ranges(padded_offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def compute_jaccard_similarities(
    left: pa.ChunkedArray, right: pa.ChunkedArray, n: int
) -> np.ndarray:
    """Return the n-gram Jaccard similarity matrix between left and right texts. Every text must contain a word."""
    texts = left if left.equals(right) else pa.chunked_array(left.chunks + right.chunks)
    starts, postings = _build_inverted_index(texts, n)
    sizes = np.bincount(postings, minlength=len(texts))
    intersections = _count_intersections(
        starts, postings, len(texts), len(left), len(right)
    )
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )


def _build_inverted_index(
    texts: pa.ChunkedArray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sorted posting list of text indices per n-gram; return the start offsets and concatenated lists."""
    chunks = [
        ngrams(batch["text"], n)
        for batch in split_text_batches(pa.table({"text": texts}).to_batches())
    ]
    postings = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.concatenate([np.diff(offsets) for _, offsets in chunks]),
    )
    hashes = np.concatenate([hashes for hashes, _ in chunks])
    del chunks
    postings = postings[np.argsort(hashes, kind="stable")]
    hashes.sort()
    is_distinct = is_run_start(hashes, postings)
    return np.flatnonzero(is_run_start(hashes)[is_distinct]), postings[is_distinct]


def _count_intersections(
    starts: np.ndarray,
    postings: np.ndarray,
    num_texts: int,
    num_left: int,
    num_right: int,
) -> np.ndarray:
    """Count the n-grams shared between each of the first ``num_left`` texts and each of the last ``num_right``.

    Multiplies binary incidence matrices one batch of n-grams at a time, using only the texts that occur in the
    batch. Sorting n-grams by their first posting keeps that set small. Self-pair counts are incomplete.
    """
    doc_freqs = np.diff(starts, append=len(postings))
    shared_ngrams = np.flatnonzero(doc_freqs > 1)
    shared_ngrams = shared_ngrams[
        np.argsort(postings[starts[shared_ngrams]], kind="stable")
    ]
    intersections = np.zeros((num_left, num_right))
    for offset in range(0, len(shared_ngrams), _NGRAMS_PER_PRODUCT):
        batch = shared_ngrams[offset : offset + _NGRAMS_PER_PRODUCT]
        batch_postings = postings[concat_ranges(starts[batch], doc_freqs[batch])]
        text_ids = np.flatnonzero(np.bincount(batch_postings))
        incidence = np.zeros((len(text_ids), len(batch)), np.float32)
        incidence[
            np.searchsorted(text_ids, batch_postings),
            np.repeat(np.arange(len(batch)), doc_freqs[batch]),
        ] = 1
        is_left = text_ids < num_left
        is_right = text_ids >= num_texts - num_right
        intersections[
            np.ix_(text_ids[is_left], text_ids[is_right] - (num_texts - num_right))
        ] += (incidence[is_left] @ incidence[is_right].T)
    return intersections
