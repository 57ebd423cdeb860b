"""Consistency checks between label type and label wording."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import commonest, item_count, percent, sum_columns
from wastelens.functions.text import fold
from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize

_LABEL = ("label_language", "label_type")


def type_conflicts(raw: DataFrame) -> DataFrame:
    """Return (wording, label type) pairs whose type is not the wording's most frequent one, ``usual_type``.

    A wording such as "use by" implies a single label type, so other types are likely data entry errors.
    ``percent`` is the pair's share of the wording's items. Case and whitespace are normalized, and blanks are excluded.
    """
    raw_counts = raw.groupBy(*_LABEL).agg(item_count())
    normalized_counts = materialize(
        raw_counts.groupBy(*(fold(F.col(name)).alias(name) for name in _LABEL)).agg(
            *sum_columns("items")
        )
    )
    pair_counts = normalized_counts.filter(
        (F.col("label_language") != "") & (F.col("label_type") != "")
    )
    modal_types = pair_counts.groupBy("label_language").agg(
        commonest(F.col("label_type"), F.col("items")).alias("usual_type"),
        F.sum("items").alias("all_items"),
    )
    return (
        lookup_join(pair_counts, modal_types, ["label_language"], "inner")
        .filter(F.col("label_type") != F.col("usual_type"))
        .select(
            *_LABEL,
            "usual_type",
            "items",
            percent(F.col("items"), F.col("all_items")).alias("percent")
        )
    )
