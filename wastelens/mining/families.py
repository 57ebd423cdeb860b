"""Group product names into families across brands, flavours, pack sizes and typos.

Collectors put the product at the end of a name ("Acme (organic) Yogurt") or before a qualifier ("Low-fat Yogurt,
Twin Pack"), and often write it on its own. The product is therefore the last segment with a suffix that also occurs
as a standalone name, and the family is the most frequent such suffix. No dictionary is needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import commonest, item_count, sum_columns, total_value
from wastelens.functions.text import fold, segments, strip, words
from wastelens.operators.lookup import lookup_join
from wastelens.operators.ranking import top_rows
from wastelens.operators.typos import likely_corrections
from wastelens.scratch import materialize

# A word is treated as a typo of another at edit distance 1 that is this many times as frequent.
TYPO_RATIO = 20
# A suffix is standalone if at least one in this many of its occurrences is a full name.
STANDALONE_RATIO = 50


def assign_product_families(items: DataFrame) -> DataFrame:
    """Return each product name with its item count, its ``family`` and that family's name and item counts."""
    names = materialize(_names_with_family(items))
    sizes = names.groupBy("family").agg(
        F.count("*").alias("family_names"), F.sum("items").alias("family_items")
    )
    return lookup_join(names, sizes, ["family"]).select(
        "food_detail", "items", "family", "family_names", "family_items"
    )


def top_families(items: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently discarded families, with the number of distinct names in each."""
    families = _names_with_family(items).groupBy("family")
    totals = families.agg(
        F.count("*").alias("names"), *sum_columns("items", "total_value")
    )
    return top_rows(totals, [F.desc("items"), F.asc("family")], limit).select(
        "position", *totals.columns
    )


def _names_with_family(items: DataFrame) -> DataFrame:
    totals = (
        items.dropna(subset=["food_detail"])
        .groupBy("food_detail")
        .agg(item_count(), total_value())
    )
    # Use a surrogate key so that long names are not repeated on every exploded word row.
    names = materialize(totals.withColumn("name", F.monotonically_increasing_id()))
    nonempty_segments = F.filter(
        segments(F.col("food_detail")), lambda segment: F.size(words(segment)) > 0
    )
    name_segments = names.withColumn("parts", nonempty_segments).select(
        "name",
        "items",
        (F.size("parts") == 1).alias("only"),
        F.posexplode("parts").alias("segment", "text"),
    )
    suffixes = materialize(_build_suffixes(name_segments))

    standalone_items = F.when(F.col("only") & F.col("whole"), F.col("items")).otherwise(
        0
    )
    counts = suffixes.groupBy("ending").agg(
        F.sum("items").alias("uses"), F.sum(standalone_items).alias("alone")
    )
    # Fall back to the first segment if the name has no standalone suffix.
    score = F.struct(
        F.when(F.col("alone") * STANDALONE_RATIO >= F.col("uses"), F.col("segment")),
        -F.col("segment"),
        "alone",
        "length",
    )
    best = (
        lookup_join(suffixes, counts, ["ending"])
        .groupBy("name")
        .agg(F.max_by("ending", score).alias("ending"))
    )
    spellings = (
        suffixes.filter("whole")
        .join(
            name_segments.select("name", "segment", strip(F.col("text")).alias("text")),
            ["name", "segment"],
        )
        .groupBy("ending")
        .agg(commonest(F.col("text"), F.col("items")).alias("family"))
    )
    # A name with no words, such as "?", forms its own family.
    family = F.coalesce("family", fold(F.col("food_detail")))
    return names.join(
        lookup_join(best, spellings, ["ending"]), "name", "left"
    ).withColumn("family", family)


def _build_suffixes(name_segments: DataFrame) -> DataFrame:
    """Return every typo-corrected suffix (``ending``) of each segment, with its ``length`` in words.

    ``whole`` flags the suffix that spans the full segment. Suffixes are stored as a running hash from the last
    word backwards, so each takes constant time and space.
    """
    tokens = name_segments.select(
        "*", F.posexplode(words(F.col("text"))).alias("pos", "word")
    ).drop("text")
    corrected_words = F.posexplode(
        F.split(F.coalesce("correction", "word"), " ")
    ).alias("half", "meant")
    corrected = lookup_join(
        tokens, _find_typo_corrections(name_segments), ["word"]
    ).select("*", corrected_words)
    reverse_window = Window.partitionBy("name", "segment").orderBy(
        F.desc("pos"), F.desc("half")
    )
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "meant", "length")).over(reverse_window)
        for seed in (1, 2)
    )
    return (
        corrected.withColumn("length", F.row_number().over(reverse_window))
        .withColumns(
            {"ending": F.struct(*hashes), "whole": F.col("pos") + F.col("half") == 0}
        )
        .select("name", "items", "only", "segment", "length", "ending", "whole")
    )


def _find_typo_corrections(name_segments: DataFrame) -> DataFrame:
    """Map each misspelled ``word`` to its correction: another word, or two words if a space was dropped."""
    tokenized = name_segments.select("items", words(F.col("text")).alias("words"))
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    counts = (
        tokenized.withColumn("word", F.explode(F.concat("words", bigrams)))
        .groupBy("word")
        .agg(F.sum("items").alias("count"))
        .filter(
            F.isnotnull("word")
            & (~F.col("word").contains(" ") | (F.col("count") >= TYPO_RATIO))
        )
    )
    return likely_corrections(counts, "word", TYPO_RATIO)
