"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, make_edge_case_texts, read_sample_rows
from tests.support import assert_same_rows, make_df, get_physical_plan
from wastelens.llm.pii import boosting
from wastelens.llm.pii.detection import (
    calibrate_threshold,
    find_personal_data,
    fit_detector,
    redact_personal_data,
)
from wastelens.llm.pii.examples import generate_synthetic_examples
from wastelens.llm.queries import personal_data_spans


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(weighted) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_strict_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in STRICT_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts: list) -> list:
    rows = (
        redact_personal_data(documents(spark, enumerate(texts)), detector)
        .select("doc_id", "text")
        .collect()
    )
    return [text for _, text in sorted(rows)]


def test_query_matches_strict_rules_and_includes_all_strict_spans(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@.-+ ()_😀é\n\x1f0179",
        "b.c",
        "x@y.z",
        "255.",
        "0001.",
        "256",
        "+1 555 ",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "999.1.2.3.4", "1.2.3.4.5.6.7.8"]
    rows = [
        *enumerate(texts, start=5000),
        *make_edge_case_texts(),
        *read_sample_rows("documents", "doc_id", "text"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = personal_data_spans(spark, str(tmp_path))
    actual, expected = result_df.collect(), []
    for doc_id, text in rows:
        spans = find_strict_spans(text)
        counts = (
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in STRICT_RULES
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(sum(row[n] for row in expected) > 20 for n in range(1, 5))
    spans_by_doc = {row["doc_id"]: row["spans"].split(",") for row in actual}
    assert all(
        set(find_strict_spans(text)) <= set(spans_by_doc[doc_id])
        for doc_id, text in rows
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))


def test_context_resolves_ambiguous_formats(spark, detector):
    cases = {
        "You can call 2125550187 today": "You can call [PHONE] today",
        "There were 2125550187 of them": None,
        "Reach us at (212) 555-0187.": "Reach us at [PHONE].",
        "Invoice 212-555-0187 is due": None,
        "Her SSN is 219-09-9999": "Her SSN is [SSN]",
        "She was born on 1984-03-12 there": "She was born on [BIRTHDATE] there",
        "It opened on 1984-03-12 there": None,
        "password=hunter2hunter2 ok": "password=[SECRET] ok",
        "see commit 0123456789abcdef0123456789abcdef01234567": None,
        "ask jane [at] example [dot] org": "ask [EMAIL]",
        "It is hosted at example.org now": None,
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
    }
    assert redact_texts(spark, detector, list(cases)) == [
        redacted or original for original, redacted in cases.items()
    ]


def test_detector_has_high_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_synthetic_examples(
        spark, count=1000, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = find_personal_data(examples_df, detector).collect()
    y_pred, y_true = (
        np.array([bool(row[name]) for row in rows]) for name in ("spans", "truth")
    )
    assert y_pred[y_true].mean() >= 0.93 and y_true[y_pred].mean() >= 0.93


def test_redaction_merges_overlapping_spans_and_preserves_other_characters(
    spark, detector
):
    cases = {
        "😀 andré.7@mail.example.com﻿, 10.0.0.1\x1f": "😀 [EMAIL]﻿, [IP]\x1f",
        "+1 (212) 555-0187": "[PHONE]",
        "root@10.0.0.1 and 4111-1111-1111-1111": "[EMAIL] and [CARD]",
    }
    assert redact_texts(spark, detector, list(cases)) == list(cases.values())


def test_redaction_handles_long_character_runs_and_thousands_of_spans(spark, detector):
    long_runs = [
        "a" * 300_000,
        "1" * 100_000,
        "x" * 100_000 + "@",
        "+1" + "(" * 100_000,
    ]
    actual = redact_texts(
        spark,
        detector,
        [*long_runs, "é a@example.com " * 5000, "a@" + "b." * 50_000 + "c"],
    )
    assert actual == [*long_runs, "é [EMAIL] " * 5000, "[EMAIL]"]


def test_edge_case_rows_without_pii_are_unchanged(spark, detector):
    docs_df = documents(spark, make_edge_case_texts())
    assert_same_rows(redact_personal_data(docs_df, detector), docs_df)
    assert find_personal_data(documents(spark, []), detector).collect() == []


def test_boosted_trees_learn_feature_interaction_and_sql_predictions_match(spark):
    features = np.random.default_rng(1).integers(0, 10, (400, 3))
    labels = (features[:, 0] > 2) & (features[:, 1] > 5) | (features[:, 0] <= 2) & (
        features[:, 1] <= 5
    )
    trees = boosting.fit_trees(features, labels, trees=20)
    probs = boosting.predict(trees, features)
    assert ((probs > 0.5) == labels).all()
    df = make_df(
        spark, [{"features": row} for row in features.tolist()], "features array<int>"
    )
    assert_same_rows(
        df.select(boosting.probability(trees, F.col("features"))),
        [(p,) for p in probs.tolist()],
    )


def test_calibrated_threshold_meets_target_precision_or_rejects_all():
    probs = np.array([0.2, 0.4, 0.6, 0.8])
    labels = np.array([True, False, True, True])
    assert 0.4 < calibrate_threshold(probs, labels, precision=0.9) <= 0.6
    assert calibrate_threshold(probs, labels, precision=0.7) <= 0.2
    assert calibrate_threshold(probs, ~labels, precision=0.9) > 1
