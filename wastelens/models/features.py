"""Feature extraction from manually entered categorical columns.

Feature hashing keeps the model size fixed regardless of cardinality. Unseen values and nulls simply
contribute no signal.
"""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.text import fold, segments, words

HASH_BUCKETS = 2**16


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a hashed ``features`` vector built only from ``columns``."""
    tokens = F.concat(
        *(
            _product_tokens() if name == "food_detail" else _category_token(name)
            for name in columns
        )
    )
    hasher = HashingTF(
        numFeatures=HASH_BUCKETS, binary=True, inputCol="tokens", outputCol="features"
    )
    return hasher.transform(df.withColumn("tokens", tokens)).drop("tokens")


def _category_token(name: str) -> Column:
    return F.array(F.concat_ws("=", F.lit(name), fold(F.col(name))))


def _product_tokens() -> Column:
    """Return a token per word (brand, variety), plus one for each segment's last word (product, packaging)."""
    name = F.col("food_detail")
    last_words = F.transform(
        segments(name),
        lambda part: F.concat(F.lit("last="), F.get(F.reverse(words(part)), 0)),
    )
    return F.concat(words(name), F.array_compact(last_words))
