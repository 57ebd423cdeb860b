"""Finding strings at edit distance 1 without pairwise comparison.

Two strings differ by a substitution if and only if deleting the character at the same position in both makes them
equal, and by an insertion if and only if one equals the other with a character deleted. It is therefore enough to
group strings by their single-deletion variants.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.operators.lookup import lookup_join
from wastelens.scratch import materialize
from wastelens.session import shuffle_partitions

WHOLE_TEXT = -1


def deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each string into one row for the original and one per deletion position (``place``).

    ``node`` identifies the string. ``remainder`` is a 128-bit digest of the variant: the XOR of the hashes of its
    (character, position) pairs. A deletion shifts later characters left by one, so a running XOR gives each digest
    in constant time. The number of strings sharing a variant is bounded by string length and alphabet size.
    """
    other_columns = [name for name in df.columns if name != column]
    # The explode multiplies rows by string length, which Spark cannot anticipate when sizing partitions.
    repartitioned_df = df.repartition(shuffle_partitions(df.sparkSession), "node")
    # Append a null sentinel, whose deletion yields the original string.
    elements = F.array_append(
        F.array_remove(F.split(column, ""), ""), F.lit(None).cast("string")
    )
    characters_df = repartitioned_df.select(
        *other_columns, F.posexplode(elements).alias("place", "character")
    )
    node_window = Window.partitionBy("node").orderBy("place")
    prefix_window = node_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_variant(seed: int) -> Column:
        hashes = (
            F.xxhash64(F.lit(seed), "character", F.col("place") - shift)
            for shift in (0, 1)
        )
        unshifted, shifted = (
            F.when(F.isnull("character"), 0).otherwise(value) for value in hashes
        )
        prefix_delta = F.bit_xor(unshifted.bitwiseXOR(shifted)).over(prefix_window)
        return (
            F.bit_xor(shifted)
            .over(full_window)
            .bitwiseXOR(prefix_delta)
            .bitwiseXOR(unshifted)
            .alias(f"half_{seed}")
        )

    hashed_df = characters_df.withColumn(
        "remainder", F.struct(hash_variant(1), hash_variant(2))
    )
    position = F.when(F.isnull("character"), WHOLE_TEXT).otherwise(F.col("place"))
    return hashed_df.select(*other_columns, position.alias("place"), "remainder")


def typo_edges(df: DataFrame, column: str) -> DataFrame:
    """Return edges ``a``-``b`` between the ``node`` ids of distinct strings at edit distance 1.

    Only enough pairs are emitted to preserve the connected components: strings sharing a variant are linked to
    the string equal to that variant, or otherwise to the lowest node with the same deletion position.
    """
    variant_window = Window.partitionBy("remainder")
    shorter_node = F.max(F.when(F.col("place") == WHOLE_TEXT, F.col("node"))).over(
        variant_window
    )
    min_node_at_position = F.min("node").over(
        variant_window.orderBy("place").rangeBetween(0, 0)
    )
    return (
        deletion_variants(df.select("node", column), column)
        .select(
            F.col("node").alias("a"),
            F.coalesce(shorter_node, min_node_at_position).alias("b"),
        )
        .filter(F.col("a") != F.col("b"))
    )


def likely_corrections(
    counts_df: DataFrame, column: str, min_ratio: float
) -> DataFrame:
    """For each string, find the ``correction`` at edit distance 1 with at least ``min_ratio`` times its ``count``.

    Each string is compared only with the most frequent string for each of its variants and deletion positions.
    """
    # Use surrogate ids because the strings may be long. Ids follow string order, so ties break deterministically.
    nodes_df = materialize(
        materialize(counts_df)
        .orderBy(column)
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidate = F.struct("count", "node")
    variant_window = Window.partitionBy("remainder")
    is_original = F.col("place") == WHOLE_TEXT
    best_longer = F.max(candidate).over(variant_window)
    best_shorter = F.max(F.when(is_original, candidate)).over(variant_window)
    best_substituted = F.max(candidate).over(
        variant_window.orderBy("place").rangeBetween(0, 0)
    )
    matches_df = (
        deletion_variants(nodes_df.select("node", "count", column), column)
        .withColumn(
            "neighbour",
            F.when(is_original, best_longer).otherwise(
                F.greatest(best_shorter, best_substituted)
            ),
        )
        .filter(F.col("neighbour.count") >= min_ratio * F.col("count"))
        .groupBy("node")
        .agg(F.max("neighbour")["node"].alias("meant"))
    )
    corrections_df = nodes_df.select(
        F.col("node").alias("meant"), F.col(column).alias("correction")
    )
    return lookup_join(
        nodes_df.join(matches_df, "node"), corrections_df, ["meant"]
    ).select(column, "correction")
