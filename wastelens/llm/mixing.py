"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame functions.

A source whose target is 2.4 times its size first contributes two guaranteed copies of every document. The remaining
0.4 is sampled without replacement: each document is ranked by random odds divided by its inclusion odds, and the
lowest ranks are selected. The sample size is fixed in advance, in the same unit as the targets, so a source deviates
from its target by at most half a document.

Only sizes and ranks are shuffled. They yield one cutoff rank per source, which is joined back to the documents.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.llm.draws import add_random_keys
from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import grand_total, running_totals
from wastelens.scratch import materialize

ADDED_COLUMNS = ("size", "source_size", "target", "copies")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus size, with at most ``max_copies`` copies of each document.

    Within a source, inclusion odds are proportional to the column named by ``preference``, such as a quality score.
    By default they are proportional to ``log1p(size)``, which favours full texts over fragments without letting
    the longest documents dominate.
    """

    share: float = 1.0
    max_copies: int = 3
    preference: str | None = None
    seed: int = 0


def word_count(text: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "bigint"
    )


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = running_totals(
        sources, [F.col("source").asc_nulls_last()], {"rank": F.lit(1)}
    )
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Add each document's ``size`` and number of ``copies``, and its source's ``source_size`` and ``target``.

    The total mix size is allocated to sources by ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight.

    Null is treated as a regular source, and a source without a finite positive weight contributes nothing. A null
    size counts as 0. A document without a positive preference gets only the guaranteed copies. Duplicate rows and
    rows without an ID are sampled independently, and the result is deterministic for the same rows and seed. Other
    columns are preserved unless they share a name with one of the four added columns. Empty input gives empty output.
    """
    plan = _build_mix_plan(documents, weights, size, settings)
    return plan.withColumn("record", F.col("record").dropFields(*ADDED_COLUMNS)).select(
        "record.*", *ADDED_COLUMNS
    )


def apply_mix(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Replicate each document according to ``plan_mix``, preserving all input columns regardless of their names."""
    plan = _build_mix_plan(documents, weights, size, settings)
    return plan.select("record", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "record.*"
    )


def _build_mix_plan(
    documents: DataFrame, weights: DataFrame, size: Column, settings: MixSettings
) -> DataFrame:
    size = F.zeroifnull(size.cast("long")).alias("size")
    with_size = documents.select(F.struct("*").alias("record"), _source_key(), size)
    preference = (
        F.log1p("size")
        if settings.preference is None
        else F.col("record")[settings.preference]
    )
    with_preference = with_size.withColumn("preference", preference.cast("double"))
    summary_cols = ["source_key", "size", "preference"]
    keyed, summary = add_random_keys(
        with_preference, ["record.doc_id", *summary_cols], summary_cols, settings.seed
    )
    quotas = materialize(
        _compute_quotas(summary, weights, settings.share, settings.max_copies)
    )
    sampling_rules = quotas.join(
        _compute_rank_cutoffs(summary, quotas), "source_key", "left"
    )
    is_sampled = F.coalesce(_pareto_rank() <= F.col("cut_off"), F.lit(False))
    copies = (F.col("certain") + is_sampled.cast("int")).cast("int").alias("copies")
    return lookup_join(keyed, sampling_rules, ["source_key"]).select(
        "record", "size", "source_size", "target", copies
    )


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source_key")


def _compute_quotas(
    summary: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies per document (``certain``) and remaining ``sample_size``."""
    source_sizes = summary.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    # Spark orders NaN above infinity.
    valid_weights = weights.filter((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(source_sizes.join(source_weights, "source_key", "left"))
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)

    # Water-filling: sources reach their caps in this order as the allocation per unit of weight rises. Assuming that
    # only the preceding sources are capped never overestimates the final allocation, and is exact for one source.
    cumulative = running_totals(
        sources.filter(weight.isNotNull()),
        [cap / weight, F.col("source_key")],
        {"full": cap, "spent": weight},
    )
    remaining = grand_total(sources, "source_size") * share - (F.col("full") - cap)
    estimates = cumulative.select(
        (remaining / (F.col("spent_total") - F.col("spent") + weight)).alias(
            "per_weight"
        )
    )
    per_weight = materialize(estimates.agg(F.max("per_weight"))).scalar()

    return (
        sources.withColumn(
            "target", F.least(cap, F.coalesce(weight * per_weight, F.lit(0.0)))
        )
        .withColumn(
            "certain", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .withColumn(
            "sample_size", F.col("target") - F.col("certain") * F.col("source_size")
        )
        .drop("weight")
    )


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds, or null for a document that cannot be sampled."""
    uniform = (F.shiftrightunsigned("draw", 64 - _UNIFORM_BITS) + 0.5) / float(
        2**_UNIFORM_BITS
    )
    source_odds = F.try_divide(
        "sample_size", F.col("source_size") - F.col("sample_size")
    )
    inclusion_odds = source_odds * F.col("preference")
    return F.when(
        (inclusion_odds > 0) & ~F.isnan(inclusion_odds),
        uniform / (1 - uniform) / inclusion_odds,
    )


def _compute_rank_cutoffs(summary: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each source, find the rank at which the cumulative document size is closest to the sample size."""
    ranked = (
        lookup_join(summary, quotas, ["source_key"])
        .withColumn("rank", _pareto_rank())
        .dropna(subset="rank")
    )
    candidates = ranked.select("source_key", "rank", "draw", "size", "sample_size")
    totals = running_totals(
        candidates,
        [F.col("rank"), F.col("draw")],
        {"reached": F.col("size")},
        ["source_key"],
    )
    sampled = totals.filter(
        F.col("reached") - F.col("size") / 2 <= F.col("sample_size")
    )
    return sampled.groupBy("source_key").agg(F.max("rank").alias("cut_off"))
