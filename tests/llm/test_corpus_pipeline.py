"""End-to-end tests of the five stages on sample data with injected test cases. The injected email address is fake."""

import json
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    read_sample_rows,
)
from tests.support import sample_dir
from wastelens.llm.tables import read_labels
from wastelens.sources.lake import write_and_read_back

TOXIC, ORIGINAL, NEAR_COPY, PRIVATE = range(5000, 5004)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(1)
    text = generate_text(rng, 200)
    injected_texts = [
        f"{generate_text(rng, 50)} stupid idiot",
        text,
        replace_random_words(rng, text, 2),
        "write to jane@example.com please",
    ]
    rows = [
        *read_sample_rows("documents", "doc_id", "text", "source"),
        *enumerate(injected_texts, start=TOXIC),
        *make_edge_case_texts(),
    ]
    docs = documents(spark, rows)
    output_dir = tmp_path_factory.mktemp("stages")
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_and_read_back(
            stage(spark, docs, sample_dir("sf0.01")), f"{output_dir}/{name}"
        )
        results[name] = docs.collect()
    return results


def ids(rows: list) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_stages_before_packing_preserve_columns(stages):
    input_columns, *stage_columns, packed_columns = (
        list(rows[0].asDict()) for rows in stages.values()
    )
    assert stage_columns == [input_columns] * 4 and {
        "sequence_id",
        "offset",
        "ids",
    } <= set(packed_columns)


def test_drops_toxic_documents_and_keeps_clean_ones(stages):
    dropped_ids = set(ids(stages["input"]) - ids(stages["toxicity"]))
    clean_ids = {
        doc_id
        for doc_id, toxic in read_sample_rows("labels", "doc_id", "toxic")
        if not toxic
    }
    assert len(dropped_ids & clean_ids) <= 2 and dropped_ids - set(range(1000)) == {
        TOXIC
    }


def test_deduplication_keeps_one_document_per_cluster(stages):
    texts = [row["text"] for row in stages["near_duplicates"] if row["text"]]
    id_counts = ids(stages["near_duplicates"])
    assert len(texts) == len(set(texts)) and (
        id_counts[ORIGINAL],
        id_counts[NEAR_COPY],
    ) == (1, 0)


def test_redacts_pii_without_dropping_rows(stages):
    assert ids(stages["personal_data"]) == ids(stages["near_duplicates"])
    (redacted_row,) = (
        row for row in stages["personal_data"] if row["doc_id"] == PRIVATE
    )
    assert (redacted_row["text"], redacted_row["n_chars"]) == (
        "write to [EMAIL] please",
        23,
    )


def test_mixing_resamples_documents_and_every_copy_is_packed(stages):
    copy_counts = Counter(stages["mixing"])
    assert set(copy_counts) < set(stages["personal_data"]) and max(
        copy_counts.values()
    ) in (2, 3)
    assert ids([piece for piece in stages["packing"] if piece["start"] == 0]) == ids(
        stages["mixing"]
    )


def test_cli_reports_each_stage_and_reuses_checkpoints_on_rerun(
    spark, tmp_path, capsys, monkeypatch
):
    def run_cli() -> list[dict]:
        corpus_pipeline.main(
            ["--data", sample_dir("sf0.001"), "--output", str(tmp_path)]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    first_reports = run_cli()
    assert [report["stage"] for report in first_reports] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    assert all(report["rows"] > 0 and not report["reused"] for report in first_reports)
    assert run_cli() == [report | {"reused": True} for report in first_reports]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    read_labels(spark, sample_dir("sf0.001")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
