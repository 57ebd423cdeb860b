"""Queries that run each operator on a full table from a data directory, using production settings.

Texts and token IDs are replaced with checksums to keep the results compact enough to audit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.llm import (
    embedding_dedup,
    impact_search,
    jaccard,
    licenses,
    mixing,
    packing,
    sharding,
    substrings,
    tokens,
    toxicity,
)
from wastelens.llm.license_templates import COMMON_NAMES
from wastelens.llm.pii.candidates import GENERATORS, PII_TYPES
from wastelens.llm.pii.detection import find_personal_data, fit_detector
from wastelens.llm.pii.examples import generate_synthetic_examples
from wastelens.llm.tables import read_documents, read_embeddings, read_labels
from wastelens.scratch import materialize, new_folder

SEQUENCE_TOKENS = 2048
TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 24
REPEAT_WINDOW = 13
SEARCH_SCALE = 64
SEARCH_TOP_K = 20
QUERY_STRIDE = 20


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.9), its cluster, and whether it is kept."""
    return embedding_dedup.deduplicate_embeddings(
        read_embeddings(spark, data_dir), threshold=0.9
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of the four most common license names."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(COMMON_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 other embeddings by quantised inner product."""
    embeddings = read_embeddings(spark, data_dir)
    index = impact_search.build_index(embeddings, SEARCH_SCALE)
    return impact_search.search(
        index, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), SEARCH_TOP_K
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    return packing.pack(
        tokenize_with_checksums(read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate link count (Jaccard similarity >= 0.8 on word 5-grams)."""
    return jaccard.cluster_by_jaccard(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a checksum of those marked ``certain``."""

    def filter_by_type(spans_col: str, pii_type: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"] == pii_type)

    def format_spans(spans_col: str) -> Column:
        ordered = F.concat(
            *(filter_by_type(spans_col, pii_type) for pii_type in PII_TYPES)
        )
        return F.array_join(
            F.transform(
                ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    detected = find_personal_data(
        read_documents(spark, data_dir),
        fit_detector(generate_synthetic_examples(spark)),
    )
    return detected.select(
        "doc_id",
        "spans",
        F.filter("spans", lambda span: span["certain"]).alias("certain"),
    ).select(
        "doc_id",
        *(
            F.size(filter_by_type("certain", pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
            for pii_type, *_, rule in GENERATORS
            if rule
        ),
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shuffled shards whose row counts differ by at most one, and return a summary row per written document."""
    sharded = sharding.shuffle_into_shards(read_documents(spark, data_dir), NUM_SHARDS)
    return sharding.write_shards(sharded, new_folder(spark, "shards")).select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and return word counts and checksums."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_documents(spark, data_dir), REPEAT_WINDOW
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        documents,
        toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir)),
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with round-robin source weights 1, 2 and 3."""
    documents = read_documents(spark, data_dir)
    sizes = materialize(
        documents.select("doc_id", "source", mixing.word_count("text").alias("words"))
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_round_robin_weights(sizes), F.col("words")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def tokenize_with_checksums(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces with the production tokenizer, adding a checksum of each piece's ``ids``."""
    path = tokens.resolve_tokenizer_path(TOKENIZER_FILENAME)
    pieces = tokens.tokenize_into_pieces(
        documents, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the third that is held out for evaluation."""
    return read_labels(spark, data_dir).filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
