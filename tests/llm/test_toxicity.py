"""Tests for Kneser-Ney models and toxicity scoring. The insults in the small corpora are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_values, make_df, sample_dir
from wastelens.llm.kneser_ney import fit_models
from wastelens.llm.queries import toxicity_scores
from wastelens.llm.tables import read_documents, read_labels
from wastelens.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


def labels(spark, rows):
    return make_df(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows],
        "doc_id long, toxic int",
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 40)} {'' if n % 4 else 'Blorthead!'} {generate_text(rng, 40)}"
        for n in range(200)
    ]
    duplicates = [
        (n, "a harmless zebra and a blorthead met") for n in range(200, 280, 4)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(280)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9001, 1),
    ]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), *duplicates, *make_edge_case_texts()]),
        labels(spark, label_rows),
    )


@pytest.fixture(scope="module")
def large_model(spark):
    """Fit a model with two rare synthetic insults (in 6 and 7 documents) among 1.8 million words of toxic text."""
    rng = random.Random(4)
    toxic_texts = [
        f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)}"
        for word in ["snarfwit"] * 6 + ["glumpface"] * 7
    ]
    toxic_texts += [
        f"{generate_text(rng, 500)} blorthead {generate_text(rng, 500)}"
        for _ in range(1800)
    ]
    texts = toxic_texts + [generate_text(rng, 1000) for _ in range(400)] * 20
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return fit_toxicity(documents(spark, enumerate(texts)), labels(spark, label_rows))


def probabilities(spark, counts_df, vocab_size, discount) -> np.ndarray:
    """Fit the models and return bigram probabilities indexed by label, previous word and word."""
    vocab_df = spark.range(vocab_size).toDF("word")
    bigrams_df = fit_models(counts_df, vocab_df, discount).with_probabilities(
        vocab_df.toDF("previous").crossJoin(vocab_df)
    )
    rows = sorted(bigrams_df.collect())
    return np.array([row["probabilities"] for row in rows]).T.reshape(
        -1, vocab_size, vocab_size
    )


@pytest.mark.parametrize("common", [0, 100_000_000])
def test_probabilities_match_kneser_ney_formula_and_sum_to_one(spark, common):
    rng = random.Random(2)
    bigram_counts = Counter(
        (n % 2, rng.randrange(4), rng.randrange(3 + n % 2)) for n in range(40)
    )
    bigram_counts += Counter({(0, 0, 0): common, (1, 0, 0): common})
    rows = [
        dict(zip(("label", "previous", "word", "count"), (*key, count)))
        for key, count in bigram_counts.items()
    ]
    counts_df = make_df(spark, rows, "label int, previous long, word long, count long")

    def interpolate(counts: Counter, word: int, backoff_prob: float) -> float:
        return (
            (max(counts[word] - 0.75, 0) + 0.75 * len(counts) * backoff_prob)
            / counts.total()
            if counts
            else backoff_prob
        )

    shared_counts = Counter(
        word for _, word in {key[1:] for key in bigram_counts}
    ) + Counter(range(5))
    for label, actual in enumerate(probabilities(spark, counts_df, 5, discount=0.75)):
        continuations = Counter(
            word for bigram_label, _, word in bigram_counts if bigram_label == label
        )
        backoff_probs = [
            interpolate(
                continuations, word, shared_counts[word] / shared_counts.total()
            )
            for word in range(5)
        ]
        for previous in range(5):
            next_word_counts = Counter(
                {
                    key[2]: n
                    for key, n in bigram_counts.items()
                    if key[:2] == (label, previous)
                }
            )
            expected = [
                interpolate(next_word_counts, word, backoff_probs[word])
                for word in range(5)
            ]
            assert actual[previous] == pytest.approx(expected)
        assert actual.sum(axis=1) == pytest.approx(1)


def test_detects_rare_insult_in_large_toxic_corpus(spark, large_model):
    docs_df = documents(
        spark, enumerate(["you snarfwit", "you blorthead", "you zebra"])
    )
    assert collect_sorted_values(drop_toxic(docs_df, large_model), "text") == [
        "you zebra"
    ]


def test_rare_bigram_counts_are_exact_in_large_toxic_corpus(spark, large_model):
    docs_df = documents(spark, [(6, "snarfwit"), (7, "glumpface")])
    evidence = dict(
        score_toxicity(docs_df, large_model).select("doc_id", "evidence").collect()
    )
    # Four distinct words follow the placeholder. There are 7 distinct bigrams, and 16 terms including the placeholder.
    discounted_mass = 4 * 0.75
    backoff = discounted_mass * (1 - 0.75 + discounted_mass * 2 / (7 + 16)) / 7
    assert evidence[7] - evidence[6] == pytest.approx(
        np.log((7 - 0.75 + backoff) / (6 - 0.75 + backoff))
    )


def test_scores_are_unchanged_with_broadcast_joins_disabled(spark, model, request):
    docs_df = documents(
        spark,
        [
            (1, "blorthead blorthead you"),
            (2, "you blortheads"),
            *make_edge_case_texts(),
        ],
    )
    expected = score_toxicity(docs_df, model).collect()
    request.getfixturevalue("as_if_large")
    assert Counter(score_toxicity(docs_df, model).collect()) == Counter(expected)


def test_zero_threshold_also_drops_empty_texts(spark, model):
    assert (
        drop_toxic(
            documents(spark, make_edge_case_texts()), model, threshold=0
        ).collect()
        == []
    )


def test_drops_insults_and_inflections_but_keeps_edge_cases_and_cooccurring_words(
    spark, model
):
    rng = random.Random(3)
    toxic_texts = [
        "you BLORTHEAD",
        f"{generate_text(rng, 50)} blortheads",
        f"{generate_text(rng, 20_000)} {'x blorthead ' * 400}",
    ]
    clean_df = documents(
        spark,
        [
            (1, "a harmless zebra"),
            (2, generate_text(rng, 100)),
            *make_edge_case_texts(),
        ],
    )
    assert_same_rows(
        drop_toxic(clean_df.union(documents(spark, enumerate(toxic_texts))), model),
        clean_df,
    )


def test_empty_text_has_lowest_score(spark, model):
    scores = dict(
        score_toxicity(documents(spark, make_edge_case_texts()), model)
        .select("doc_id", "score")
        .collect()
    )
    assert (
        0
        <= scores[9001]
        == scores[9002]
        == scores[9003]
        == min(scores.values())
        < scores[9004]
        < 0.1
    )


@pytest.mark.parametrize(("verdicts", "expected"), [([], 0.5), ([(1, 0)], 0.0)])
def test_no_document_scores_as_toxic_without_toxic_training_examples(
    spark, verdicts, expected
):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    scores = collect_sorted_values(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, verdicts))), "score"
    )
    assert scores == pytest.approx([expected] * 2, abs=0.01)


@pytest.mark.parametrize(("kind", "label"), [("double", 0.9), ("string", "unsure")])
def test_training_ignores_non_binary_labels(spark, kind, label):
    docs_df = documents(spark, [(1, "some words")])
    labels_df = make_df(
        spark, [{"doc_id": 1, "toxic": label}], f"doc_id long, toxic {kind}"
    )
    assert collect_sorted_values(
        score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)), "score"
    ) == pytest.approx([0.5], abs=0.01)


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_has_high_recall_and_specificity_on_held_out_documents(spark):
    true_labels = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = toxicity_scores(spark, sample_dir("sf0.1")).collect()
    assert len(rows) == 10_000
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 200 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    flipped_label = F.when(
        F.expr("crc32(string(doc_id)) % 3 = 1"), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    read_labels(spark, data_dir).withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, data_dir)
    )
