"""Score toxicity with class-conditional Kneser-Ney language models.

One model is trained on toxic documents and one on non-toxic documents. A text's ``evidence`` is its per-word
log-likelihood ratio under the two models, which isotonic regression calibrates to a probability.

Toxic documents are rare, so they differ from the rest in language and topic by chance, and that noise would
dominate the signal from insults. The vocabulary is therefore limited to words and stems that are significantly
more frequent in toxic texts; all other words map to a single placeholder. The vocabulary grows with the amount of
labelled text, so it and the models are stored as DataFrames and joined to the words of the texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    is_run_start,
    offsets_to_parent_indices,
    split_text_batches,
)
from wastelens.llm.kneser_ney import BigramModels, fit_models
from wastelens.llm.words import (
    EncodedWords,
    combine_hashes,
    hash_strings,
    split_words,
    dictionary_encode_words,
)
from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize

TOXICITY_THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 6, 7)
_WORD_END = " "
# The term for the empty word, which never occurs in a text.
_PLACEHOLDER = _WORD_END
_DIGEST_BYTES = 16
_NEUTRAL_CALIBRATION = ((0.0,), (0.5,))
_CURVE_WEIGHT = 0.998
_BINS_PER_UNIT = 1000
_COUNTING_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class ToxicitySettings:
    """The Kneser-Ney ``discount`` and the vocabulary selection thresholds.

    A word or stem must be at least ``min_contrast`` times as frequent in toxic texts as in non-toxic texts, with
    a G statistic of at least ``min_evidence``.
    """

    discount: float = 0.75
    min_evidence: float = 18.0
    min_contrast: float = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the vocabulary (``term``, ``contrast``), both language models, and the calibration curve."""

    terms: DataFrame
    languages: BigramModels
    curve: tuple[Sequence[float], Sequence[float]]

    def probability(self, evidence: Column) -> Column:
        """Return the calibrated score. A small evidence term breaks ties on the flat segments of the curve."""
        curve = self.curve

        @F.arrow_udf("double")
        def calibrate(values: pa.Array) -> pa.Array:
            return pa.array(np.interp(values.to_numpy(zero_copy_only=False), *curve))

        return _CURVE_WEIGHT * calibrate(evidence) + 0.001 * (1 + F.tanh(evidence))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the full text of every document labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and other label values, such as 0.9 or a word, are ignored. A document with both labels is treated as
    toxic. Duplicate documents each count. If there are no labelled words, every text scores about 0.5.
    """
    toxic = F.col("toxic").try_cast("double")
    doc_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).cast("int").alias("label"))
    )
    labelled = lookup_join(
        documents.select("doc_id", "text"), doc_labels, ["doc_id"], "inner"
    )
    training = materialize(labelled.select("label", "text"))
    terms = materialize(_build_vocabulary(training, settings))
    text_counts = training.groupBy(_text_digest(), "label").agg(
        F.count("*").alias("copies")
    )
    bigrams = materialize(_count_bigrams(training, terms).join(text_counts, "digest"))
    weighted_counts = bigrams.withColumn("count", F.col("count") * F.col("copies"))
    language_models = fit_models(
        weighted_counts, terms.select(F.col("term").alias("word")), settings.discount
    )
    curve = _fit_isotonic_calibration(
        _compute_log_likelihood_ratio(
            bigrams, language_models, ["digest", "label", "copies"]
        )
    )
    return ToxicityModel(terms, language_models, curve or _NEUTRAL_CALIBRATION)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols``, ``evidence`` and a ``score`` between 0 and 1 for each document.

    The score depends only on the text, which is not truncated. Null texts and texts without words get the lowest
    score. Rows are scored independently, so duplicates get the same score and nulls in other columns are preserved.
    Existing ``evidence`` and ``score`` columns are replaced. Empty input produces empty output.
    """
    keep_cols = [name for name in keep_cols if name not in ("evidence", "score")]
    records = documents.select(F.struct(*keep_cols).alias("record"), _text_digest())
    evidence = F.coalesce("evidence", F.lit(-np.inf))
    return lookup_join(
        records, _score_distinct_texts(documents, model), ["digest"]
    ).select(
        "record.*",
        evidence.alias("evidence"),
        model.probability(evidence).alias("score"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that ``score_toxicity`` scores below ``threshold``, preserving columns of any name."""
    records = documents.select(F.struct("*").alias("record"), _text_digest())
    # Texts without words have no evidence row. They score lowest, so if they reach the threshold, every text does.
    if _CURVE_WEIGHT * model.curve[1][0] >= threshold:
        return documents.limit(0)
    toxic_texts = _score_distinct_texts(documents, model).filter(
        model.probability(F.col("evidence")) >= threshold
    )
    return lookup_join(
        records, toxic_texts.select("digest"), ["digest"], "left_anti"
    ).select("record.*")


def _text_digest() -> Column:
    """Return a content hash of the text to use as a join key, since ids may be null or duplicated."""
    return F.substring(F.unhex(F.sha2("text", 256)), 1, _DIGEST_BYTES).alias("digest")


def _score_distinct_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``digest`` and ``evidence`` of each distinct text that has at least one word."""
    return _compute_log_likelihood_ratio(
        materialize(_count_bigrams(documents, model.terms)), model.languages, ["digest"]
    )


def _compute_log_likelihood_ratio(
    bigrams: DataFrame, language_models: BigramModels, keys: Sequence[str]
) -> DataFrame:
    """Compute the per-word log-likelihood ratio (toxic vs. non-toxic) of each text's bigrams, grouped by ``keys``."""
    log_ratio = F.log(F.col("probabilities")[1] / F.col("probabilities")[0])
    # Sum as decimals so that the result does not depend on row order.
    total = F.sum((F.col("count") * log_ratio).cast("decimal(38, 18)")).cast("double")
    return (
        language_models.with_probabilities(bigrams)
        .groupBy(*keys)
        .agg((total / F.sum("count")).alias("evidence"))
    )


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase runs of Unicode letters and digits."""
    raw_words = split_words(texts)
    tokens = dictionary_encode_words(
        pc.split_pattern_regex(pc.utf8_lower(raw_words.vocabulary), r"[^\pL\pM\pN]+")
    )
    return EncodedWords(
        tokens.vocabulary, *raw_words.expand(to_list_array(tokens.bounds, tokens.codes))
    )


def _explode_terms(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per candidate ``term``: its prefix stems and the full word."""
    stems = [
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in _STEM_LENGTHS
    ]
    candidate_terms = F.explode(F.array(*stems, F.concat("word", F.lit(_WORD_END))))
    return words.withColumn("term", candidate_terms).dropna(subset="term")


def _index_word_positions(documents: DataFrame) -> DataFrame:
    """Build a per-batch inverted index from each ``word`` to its occurrences (``places``).

    An empty word is appended to every text as an end-of-text sentinel.
    """

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _tokenize(batch["text"])
            doc_indices = offsets_to_parent_indices(words.bounds)
            vocabulary = pa.concat_arrays(
                [words.vocabulary, pa.array([""], words.vocabulary.type)]
            )
            codes = np.append(
                words.codes,
                np.full(len(batch), len(words.vocabulary), words.codes.dtype),
            )
            positions = np.append(
                np.arange(len(doc_indices)) - words.bounds[doc_indices],
                np.diff(words.bounds),
            )
            order = np.argsort(codes)
            digests = batch["digest"].take(
                np.append(doc_indices, np.arange(len(batch)))[order]
            )
            postings = pa.StructArray.from_arrays(
                [digests, positions.astype(np.int32)[order]], ["digest", "position"]
            )
            yield pa.record_batch(
                [
                    vocabulary,
                    to_list_array(lengths_to_offsets(np.bincount(codes)), postings),
                ],
                ["word", "places"],
            )

    schema = "word string, places array<struct<digest: binary, position: int>>"
    return documents.select(_text_digest(), "text").mapInArrow(build_index, schema)


def _count_bigrams(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``count`` of each (``previous``, ``word``) bigram per distinct text, keyed by ``digest``.

    Each word maps to its highest-contrast term, and each text is left-padded with a placeholder. The join returns
    only term positions and end-of-text sentinels; placeholder counts are derived from the gaps between them.
    """
    term_positions = (
        lookup_join(
            _explode_terms(_index_word_positions(documents)), terms, ["term"], "inner"
        )
        .select("term", "contrast", F.inline("places"))
        .groupBy("digest", "position")
        .agg(F.min_by("term", F.struct(-F.col("contrast"), "term")).alias("term"))
    )
    text_window = Window.partitionBy("digest").orderBy("position")
    with_gaps = term_positions.withColumns(
        {
            "last": F.lag("term", 1, _PLACEHOLDER).over(text_window),
            "gap": F.col("position") - F.lag("position", 1, -1).over(text_window) - 1,
        }
    )

    def make_bigram(previous: Column, word: Column, count: Column) -> Column:
        return F.struct(
            previous.alias("previous"),
            word.alias("word"),
            count.cast("long").alias("count"),
        )

    term = F.col("term")
    prev_term = F.col("last")
    gap = F.col("gap")
    placeholder = F.lit(_PLACEHOLDER)
    segment_bigrams = F.array(
        make_bigram(prev_term, placeholder, gap > 0),
        make_bigram(placeholder, placeholder, gap - 1),
        make_bigram(
            F.when(gap > 0, placeholder).otherwise(prev_term), term, term != placeholder
        ),
    )
    bigrams = with_gaps.select("digest", F.inline(segment_bigrams)).filter(
        F.col("count") > 0
    )
    return bigrams.groupBy("digest", "previous", "word").agg(
        F.sum("count").alias("count")
    )


def _count_document_frequencies(training: DataFrame) -> DataFrame:
    """Count the non-toxic (``ordinary``) and ``toxic`` documents that contain each ``word``.

    Toxic documents are deduplicated by the two words surrounding the word's first occurrence. Otherwise every rare
    word in a heavily duplicated toxic text, or in its boilerplate, would be mistaken for an insult.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _COUNTING_BATCH_BYTES):
            words = _tokenize(batch["text"])
            doc_indices = offsets_to_parent_indices(words.bounds)
            hashes = hash_strings(words.vocabulary)[words.codes]
            has_prev = ~is_run_start(doc_indices)
            prev_hashes = np.roll(hashes, 1) * has_prev
            next_hashes = np.roll(hashes * has_prev, -1)
            first_indices = np.unique(
                doc_indices * len(words.vocabulary) + words.codes, return_index=True
            )[1]
            is_toxic = batch["label"].to_numpy()[doc_indices[first_indices]] == 1
            non_toxic_codes, doc_counts = np.unique(
                words.codes[first_indices[~is_toxic]], return_counts=True
            )
            yield pa.record_batch(
                [
                    words.vocabulary.take(non_toxic_codes),
                    doc_counts,
                    pa.nulls(len(doc_counts), pa.int64()),
                ],
                columns,
            )
            toxic_indices = first_indices[is_toxic]
            contexts = combine_hashes(
                prev_hashes[toxic_indices], next_hashes[toxic_indices]
            ).view(np.int64)
            yield pa.record_batch(
                [
                    words.vocabulary.take(words.codes[toxic_indices]),
                    np.zeros_like(contexts),
                    contexts,
                ],
                columns,
            )

    columns = ["word", "ordinary", "context"]
    partial_counts = training.mapInArrow(
        count_words, "word string, ordinary long, context long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("ordinary").alias("ordinary"), F.count_distinct("context").alias("toxic")
    )


def _build_vocabulary(training: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Select the words and stems associated with toxic texts, plus the placeholder.

    A ``term`` with higher ``contrast`` is more discriminative.
    """
    placeholder = training.sparkSession.sql(
        "SELECT ? AS term, 0D AS contrast", [_PLACEHOLDER]
    )
    classes = ("ordinary", "toxic")
    sum_exprs = [F.sum(name).alias(name) for name in classes]
    word_counts = materialize(_count_document_frequencies(training))
    totals = word_counts.agg(*sum_exprs).first().asDict()
    if not all(totals.values()):
        return placeholder

    term_counts = _explode_terms(word_counts).groupBy("term").agg(*sum_exprs)

    def g_test_component(name: str) -> Column:
        expected = (F.col("ordinary") + F.col("toxic")) * (
            totals[name] / sum(totals.values())
        )
        return F.when(
            F.col(name) > 0, 2 * F.col(name) * F.log(F.col(name) / expected)
        ).otherwise(0)

    non_toxic_rate, toxic_rate = (F.col(name) / totals[name] for name in classes)
    selected_terms = term_counts.filter(
        (toxic_rate >= settings.min_contrast * non_toxic_rate)
        & (
            g_test_component("ordinary") + g_test_component("toxic")
            >= settings.min_evidence
        )
    )
    contrast = (F.col("toxic") / (F.col("ordinary") + 1)).alias("contrast")
    return selected_terms.select("term", contrast).union(placeholder)


def _fit_isotonic_calibration(
    scored: DataFrame,
) -> tuple[list[float], list[float]] | None:
    """Fit an isotonic calibration curve by pooling adjacent violators (PAVA) on a histogram of the evidence.

    The per-word log-likelihood ratio is at most a few dozen, which bounds the size of the collected histogram.
    """
    bins = scored.groupBy(F.round(F.col("evidence") * _BINS_PER_UNIT))
    blocks: list[tuple[float, float, int, int]] = []
    for high, toxic_count, row_count in sorted(
        bins.agg(F.sum(F.col("label") * F.col("copies")), F.sum("copies")).collect()
    ):
        low = high
        while blocks and blocks[-1][2] * row_count >= toxic_count * blocks[-1][3]:
            low, _, prev_toxic_count, prev_row_count = blocks.pop()
            toxic_count, row_count = (
                toxic_count + prev_toxic_count,
                row_count + prev_row_count,
            )
        blocks.append((low, high, toxic_count, row_count))
    knots = [
        (edge / _BINS_PER_UNIT, toxic_count / row_count)
        for low, high, toxic_count, row_count in blocks
        for edge in (low, high)
    ]
    return tuple(map(list, zip(*knots))) or None
