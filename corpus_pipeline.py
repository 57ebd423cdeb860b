"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory containing the ``labels`` table. Each output is checkpointed to Parquet and read back by the next stage, so
at most one stage has to be recomputed after an executor failure or an interrupted run.
"""

import argparse
import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.llm import jaccard, mixing, packing, toxicity
from wastelens.llm.pii.detection import fit_detector, redact_personal_data
from wastelens.llm.pii.examples import generate_synthetic_examples
from wastelens.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    read_training_labels,
)
from wastelens.llm.stages import (
    StageResult,
    release_executor_memory,
    fingerprint_files,
    run_stages,
)
from wastelens.llm.tables import read_documents, read_labels
from wastelens.scratch import new_folder
from wastelens.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7. Null and empty texts score lowest; duplicates get the same result."""
    release_executor_memory(spark)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per cluster of exact or near duplicates. Texts with no words are all kept."""
    release_executor_memory(spark)
    return jaccard.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    release_executor_memory(spark)
    return redact_personal_data(
        docs, fit_detector(generate_synthetic_examples(spark))
    ).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so word counts by source (nulls last) follow the ratio 1, 2, 3, 1, ..."""
    release_executor_memory(spark)
    return mixing.apply_mix(
        docs, mixing.assign_round_robin_weights(docs), mixing.word_count("text")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the tokens into sequences. Null text is treated as empty.

    Returns one row per piece with its token IDs. Use ``packing.assemble_sequences`` to build padded sequences.
    """
    release_executor_memory(spark)
    return packing.pack(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    *_, final_result = run_pipeline(spark, sf_dir, new_folder(spark, "corpus"))
    return final_result.rows


def run_pipeline(
    spark: SparkSession, data_dir: str, output: str
) -> Iterator[StageResult]:
    """Checkpoint each stage under ``output``, reusing checkpoints built from the same documents and labels."""
    documents = read_documents(spark, data_dir)
    return run_stages(
        STAGES,
        documents,
        data_dir,
        output,
        fingerprint_files(documents, read_labels(spark, data_dir)),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print a line of JSON for each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder with documents and labels",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="give the same one again to resume a run",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    args = parser.parse_args(argv)
    for result in run_pipeline(build_session(args.master), args.data, args.output):
        report = {
            "stage": result.name,
            "rows": result.rows.count(),
            "reused": result.reused,
            "folder": result.folder,
        }
        print(json.dumps(report), flush=True)


if __name__ == "__main__":
    main()
