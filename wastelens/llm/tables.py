"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wastelens.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotator labels, which cover a subset of the documents: ``doc_id``, ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))
