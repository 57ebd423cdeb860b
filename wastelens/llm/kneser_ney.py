"""Per-class interpolated Kneser-Ney bigram models that back off to shared continuation counts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize

NUM_CLASSES = 2


@dataclass(frozen=True)
class BigramModels:
    """Lookup tables for ``P(word | previous) = (kept + freed * lower) / total``, or ``lower`` for an unseen context.

    ``bigrams`` holds the discounted count (``kept``). ``contexts`` holds the ``total`` count and the discount mass
    (``freed``) for each ``previous`` word. ``words`` holds the lower-order probability (``lower``). These statistics
    are per class, and their column names are suffixed with the class label.
    """

    bigrams: DataFrame
    contexts: DataFrame
    words: DataFrame

    def with_probabilities(self, pairs: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array holding ``P(word | previous)``, indexed by class label."""

        def probability(label: int) -> Column:
            discounted, backoff_mass, backoff_prob, total = (
                F.col(f"{name}{label}") for name in ("kept", "freed", "lower", "total")
            )
            return F.when(
                total > 0,
                (F.zeroifnull(discounted) + backoff_mass * backoff_prob) / total,
            ).otherwise(backoff_prob)

        joined = lookup_join(pairs, self.bigrams, ["previous", "word"])
        joined = lookup_join(
            lookup_join(joined, self.contexts, ["previous"]), self.words, ["word"]
        )
        return joined.select(
            *pairs.columns,
            F.array(*map(probability, range(NUM_CLASSES))).alias("probabilities"),
        )


def fit_models(
    counts: DataFrame, vocabulary: DataFrame, discount: float
) -> BigramModels:
    """Fit models for labels 0 and 1 from the summed ``count`` per ``label``, ``previous`` and ``word``.

    Each class's bigrams back off to its continuation counts: the number of distinct words that precede a word.
    These back off to the pooled continuation counts of both classes, so rare words have similar probabilities in
    each. The pooled counts use add-one smoothing over the vocabulary, so no ``word`` in it has zero probability.
    """

    def class_count(label: int) -> Column:
        return F.col(f"count{label}")

    def discounted_count(label: int) -> Column:
        return F.greatest(class_count(label) - discount, F.lit(0))

    count_aggs = _per_class_columns(
        "count", lambda label: F.sum(F.when(F.col("label") == label, F.col("count")))
    )
    bigrams = materialize(counts.groupBy("previous", "word").agg(*count_aggs))
    total_aggs = [
        *_per_class_columns("total", lambda label: F.sum(class_count(label))),
        *_per_class_columns(
            "freed", lambda label: F.sum(class_count(label) - discounted_count(label))
        ),
    ]
    continuations = materialize(
        bigrams.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            *_per_class_columns("count", lambda label: F.count(class_count(label))),
            F.count("*").alias("shared"),
        )
    )
    totals = continuations.agg(*total_aggs, F.sum("shared").alias("shared")).first()

    def backoff_probability(label: int) -> Column:
        pooled_prob = F.col("shared") / totals["shared"]
        total = totals[f"total{label}"]
        return (
            (discounted_count(label) + totals[f"freed{label}"] * pooled_prob) / total
            if total
            else pooled_prob
        )

    return BigramModels(
        bigrams=bigrams.select(
            "previous", "word", *_per_class_columns("kept", discounted_count)
        ),
        contexts=bigrams.groupBy("previous").agg(*total_aggs),
        words=continuations.select(
            "word", *_per_class_columns("lower", backoff_probability)
        ),
    )


def _per_class_columns(
    prefix: str, build_column: Callable[[int], Column]
) -> list[Column]:
    return [
        build_column(label).alias(f"{prefix}{label}") for label in range(NUM_CLASSES)
    ]
