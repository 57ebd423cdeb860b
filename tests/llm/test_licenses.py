"""Tests for license scanning, using synthetic texts and a brute-force search for license names as the reference."""

import random
import re

import pytest

from tests.llm.support import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan
from wastelens.llm.license_templates import COMMON_NAMES, NOTICES, TEMPLATES, Template
from wastelens.llm.licenses import scan_licenses
from wastelens.llm.queries import license_scan

NOTICE_BY_LABEL = {template.label: template.text for template in NOTICES}


def brute_force_search(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )
    matches = [
        (start, template.label)
        for template in COMMON_NAMES
        for start in range(len(words))
        if words[start : start + len(template.text.split())] == template.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_notice_spans(spark, texts: list[str]) -> list[list]:
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [span for span in row["spans"] if not TEMPLATES[span["template"]].exact]
        for row in rows
    ]


def test_query_finds_every_occurrence_of_common_license_names(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = "gnu general public license GNU General Public apache MIT cc by CC-BY licenses é".split(
        " "
    )
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice(" _\n/") for _ in range(300))
        for _ in range(30)
    ]
    texts += [
        "cc by",
        "cc",
        "cc cc by by",
        "cc by " * 3000,
        "mİt license",
        "cc by",
        "gnu general x public license",
    ]
    texts += [f"{generate_text(rng, 50_000)} (GNU general-public LICENSE)"]
    rows = [
        *enumerate(texts, start=5000),
        *make_edge_case_texts(),
        *[(7, "MIT License")] * 2,
    ]
    rows += read_sample_rows("documents", "doc_id", "text")
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = license_scan(spark, str(tmp_path))
    result_rows = result.collect()
    assert_same_rows(
        [row[:6] for row in result_rows], [brute_force_search(*row) for row in rows]
    )
    assert all(
        set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        for row in result_rows
    )
    assert all(
        (row["score"] > 0) == bool(row["labels"]) and row["score"] <= 1
        for row in result_rows
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


def test_each_notice_matches_only_its_own_label_at_correct_offset(spark):
    spans_per_doc = find_notice_spans(
        spark,
        [f"three words before {text} and after" for text in NOTICE_BY_LABEL.values()],
    )
    assert [
        [(s["label"], s["start"], s["score"]) for s in spans] for spans in spans_per_doc
    ] == [[(label, 3, 1.0)] for label in NOTICE_BY_LABEL]


def test_merges_reworded_notices_across_diagonals_and_rejects_fragments(spark):
    words = NOTICE_BY_LABEL["mit"].split()
    reworded = " ".join(
        [
            *words[:12],
            "really",
            "truly",
            *words[12:24],
            *words[27:38],
            "or",
            *words[38:],
        ]
    )
    scrambled = " ".join(
        word for start in range(48, -1, -4) for word in words[start : start + 4]
    )
    [merged_span], repeated_spans, *fragment_spans = find_notice_spans(
        spark,
        [reworded, f"{NOTICE_BY_LABEL['bsd']}. " * 2, " ".join(words[:20]), scrambled],
    )
    assert (merged_span["label"], merged_span["start"], merged_span["end"]) == (
        "mit",
        0,
        len(re.findall(r"\w+", reworded)),
    )
    assert 0.9 < merged_span["score"] < 1
    assert [(span["start"], span["end"]) for span in repeated_spans] == [
        (0, 21),
        (21, 42),
    ]
    assert fragment_spans == [[], []]


def test_custom_templates_require_at_least_one_word(spark):
    df = documents(spark, [(1, "WTFPL, or wtfpl")])
    (row,) = scan_licenses(df, [Template("own", "WTFPL")]).collect()
    assert [span["start"] for span in row["spans"]] == [0, 2]
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(df, [Template("own", "?")])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
