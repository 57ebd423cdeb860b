"""Reproducible stratified sampling for auditing records against their photos."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.comparison import fingerprint
from wastelens.operators.cleaning import title_case_categories
from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import top_rows
from wastelens.quality.duplicates import deduplicate_rows

BUCKETS = 2**13

_SHOWN = ("id", "image_id", "food_type")
_MANTISSA_BITS = 53


def sample_by_food_type(
    raw: DataFrame, size: int = 100, seed: int = 0, buckets: int = BUCKETS
) -> DataFrame:
    """Sample ``size`` items per food type without replacement, or all items if the type has fewer.

    ``weight`` is the number of items each sampled item represents. Each stratum is hashed into buckets, and a
    first sampling stage over the bucket counts sets each bucket's quota. Only rows from at most ``size`` buckets
    per stratum are shuffled, while every row in a stratum has the same inclusion probability.
    """
    bucket = F.struct("food_type", F.pmod(fingerprint(_SHOWN), buckets).alias("number"))
    bucketed_rows = title_case_categories(raw.select(*_SHOWN)).withColumn(
        "bucket", bucket
    )
    bucket_counts = deduplicate_rows(bucketed_rows.select("bucket.*"))
    bucket_counts = bucket_counts.withColumn(
        "stratum_rows", F.sum("copies").over(Window.partitionBy("food_type"))
    )
    quotas = (
        _sample_without_replacement(
            bucket_counts, ["food_type", "number"], "food_type", size, seed
        )
        .groupBy(F.struct("food_type", "number").alias("bucket"), "stratum_rows")
        .agg(F.count("*").alias("quota"))
    )
    candidates = deduplicate_rows(
        lookup_join(bucketed_rows, quotas, ["bucket"], "inner")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        _sample_without_replacement(candidates, _SHOWN, "bucket", size, seed)
        .filter(F.col("position") <= F.col("quota"))
        .select(*_SHOWN, "stratum_rows", weight.alias("weight"))
    )


def _sample_without_replacement(
    counts: DataFrame,
    key_columns: Sequence[str],
    group_column: str,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``size`` candidates per ``group_column`` value, treating each row as ``copies`` candidates.

    Each candidate gets an exponentially distributed arrival time, and the earliest are selected. Times are derived
    by hashing the seed and ``key_columns``, so they are independent of row order and task retries. Only a row's
    first ``size`` copies can be selected, so their times are generated directly from the spacings between
    exponential order statistics.
    """

    def draw_interarrival_time(copy_number: Column) -> Column:
        hashed = F.xxhash64(
            F.lit(seed), fingerprint(key_columns), copy_number.cast("long")
        )
        uniform = (
            F.shiftrightunsigned(hashed, 64 - _MANTISSA_BITS) + 1
        ) / 2.0**_MANTISSA_BITS
        return -F.log(uniform) / (F.col("copies") - copy_number + 1)

    def select_earliest(rows: DataFrame, arrival_time: Column) -> DataFrame:
        return top_rows(
            rows.withColumn("arrival", arrival_time),
            [F.col(name) for name in ("arrival", *key_columns)],
            size,
            [group_column],
        )

    candidates = select_earliest(counts, draw_interarrival_time(F.lit(1)))
    exploded_rows = candidates.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(size))))
    )
    return select_earliest(
        exploded_rows,
        F.sum(draw_interarrival_time(F.col("copy"))).over(
            Window.partitionBy(group_column, *key_columns).orderBy("copy")
        ),
    )
