"""Train a PII detector and apply it to documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.llm.pii import boosting
from wastelens.llm.pii.candidates import PII_TYPES, find_candidates
from wastelens.llm.pii.expressions import (
    to_code_points,
    slice_code_points,
    let,
    running,
)
from wastelens.llm.pii.features import extract_features

MAX_TRAINING_CANDIDATES = 30_000

_CALIBRATION_MODULUS = 4
_THRESHOLDS = np.linspace(0.05, 1, 96)


@dataclass(frozen=True)
class Detector:
    """Boosted trees and, for each of ``PII_TYPES``, the minimum probability at which a candidate is accepted."""

    trees: list[boosting.Tree]
    thresholds: list[float]


def fit_detector(
    examples: DataFrame,
    precision: float = 0.95,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> Detector:
    """Train a detector on annotated examples: a ``text`` and its ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if it lies within a span of the same type and covers more than half of it. The
    trees are fitted on a deterministic sample of at most ``max_candidates`` candidates. A quarter of the texts is
    held out to calibrate each type's threshold for the best recall at the target ``precision``.
    """
    candidate = F.col("candidate")

    def matches_candidate(span: Column) -> Column:
        is_contained = (candidate["start"] >= span["start"]) & (
            candidate["end"] <= span["end"]
        )
        covers_majority = (
            2 * (candidate["end"] - candidate["start"]) > span["end"] - span["start"]
        )
        return (span["kind"] == candidate["kind"]) & is_contained & covers_majority

    candidates = examples.select(
        "text",
        "spans",
        F.explode_outer(find_candidates(F.col("text"))).alias("candidate"),
    )
    labelled = candidates.filter(candidate.isNotNull()).select(
        F.xxhash64("text", candidate).alias("draw"),
        candidate["kind"],
        extract_features(candidate),
        F.coalesce(F.exists("spans", matches_candidate), F.lit(False)),
        F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0,
    )
    sample = (
        labelled.toDF("draw", "kind", "features", "right", "held")
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if all(row["held"] for row in sample):
        raise ValueError(
            "The examples hold too little that looks like personal data to learn from"
        )
    _, pii_types, features, labels, is_held_out = map(np.array, zip(*sample))
    trees = boosting.fit_trees(features[~is_held_out], labels[~is_held_out])
    probabilities = boosting.predict(trees, features)
    masks = [is_held_out & (pii_types == pii_type) for pii_type in PII_TYPES]
    return Detector(
        trees,
        [
            calibrate_threshold(probabilities[mask], labels[mask], precision)
            for mask in masks
        ],
    )


def calibrate_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the median of the thresholds with the best recall at the target precision, or 2.0 to reject all."""
    predictions = probabilities >= _THRESHOLDS[:, None]
    true_positives = (predictions & labels).sum(axis=1)
    true_positives[true_positives < precision * predictions.sum(axis=1)] = -1
    return (
        float(np.median(_THRESHOLDS[true_positives == true_positives.max()]))
        if true_positives.max() > 0
        else 2.0
    )


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``spans`` column with the PII spans of each document, ordered by position.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive) and ``probability``.
    Email addresses, IP addresses, card numbers and international phone numbers that pass strict validation are
    marked ``certain`` and always kept. Other spans must meet their threshold and not be contained in another span.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, so
    duplicate rows and nulls in other columns do not affect the result. An existing ``spans`` column is replaced
    and all other columns are preserved. Empty input gives empty output.
    """
    return documents.withColumn("spans", _detect_spans(F.col("text"), detector))


def redact_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the tag of the first. Texts without spans (including nulls) and all other
    columns are left unchanged.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(text)

    return documents.withColumn("text", let(_detect_spans(text, detector), redact))


def _detect_spans(text: Column, detector: Detector) -> Column:
    def score(candidate: Column) -> Column:
        probability = let(
            extract_features(candidate),
            lambda features: boosting.probability(detector.trees, features),
        )
        span = F.struct(
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            )
        )
        # Sorting on these fields puts a span after those that contain it.
        sort_keys = (candidate["start"], -candidate["end"], ~candidate["certain"])
        return F.struct(
            *sort_keys, span.withField("probability", probability).alias("span")
        )

    def is_accepted(entry: Column) -> Column:
        span = entry["span"]
        threshold = F.map_from_arrays(
            F.lit(list(PII_TYPES)), F.lit(detector.thresholds)
        )[span["kind"]]
        return span["certain"] | (span["probability"] >= threshold)

    def drop_nested(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            )

        return let(_running_max_end(spans), filter_spans)

    return let(
        F.sort_array(F.filter(F.transform(find_candidates(text), score), is_accepted))[
            "span"
        ],
        drop_nested,
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _replace_spans(text: Column, spans: Column) -> Column:
    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_code_points(encoded, max_ends[i], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= max_ends[i], segment)

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_code_points(encoded, F.element_at(max_ends, -1)),
        )

    return let(
        to_code_points(text),
        lambda encoded: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(encoded, max_ends)
        ),
    )
