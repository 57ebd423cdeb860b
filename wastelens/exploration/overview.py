"""Table-level profiling: row preview, column types, shape and cardinality."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wastelens.exploration.strict import has_valid_dates
from wastelens.functions.sketches import estimate_distinct_count, distinct_sketch
from wastelens.operators.cleaning import (
    clean_items,
    passes_date_check,
    passes_trimmed_date_check,
)
from wastelens.operators.reshape import aggregate_per_column, local_table


def get_first_rows(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows, sorted by all columns (nulls last) for a deterministic result."""
    return df.orderBy(*(F.asc_nulls_last(name) for name in df.columns)).limit(limit)


def list_column_types(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> DataFrame:
    """List the position, name and data type of every column in each stage's schema."""
    rows = [
        (stage, position, field.name, field.dataType.simpleString())
        for stage, schema in schemas.items()
        for position, field in enumerate(schema, start=1)
    ]
    return local_table(
        spark, rows, "stage string, position int, column_name string, data_type string"
    )


def get_shapes_by_stage(raw_df: DataFrame) -> DataFrame:
    """Return row and column counts for the raw table, after each strict cleaning step and after processing."""
    n_raw_cols = len(raw_df.columns)
    stages = {
        "raw": (F.lit(True), n_raw_cols),
        "length_checked": (passes_trimmed_date_check(), n_raw_cols),
        "explored": (has_valid_dates(), n_raw_cols),
        "processed": (passes_date_check(), len(clean_items(raw_df).columns)),
    }
    metrics = {
        stage: {"n_rows": F.count_if(cond), "n_cols": F.lit(n_cols)}
        for stage, (cond, n_cols) in stages.items()
    }
    return aggregate_per_column(raw_df, metrics, label="stage")


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only sketches are shuffled."""
    metrics = {
        name: {
            "filled_rows": F.count(name),
            "approx_distinct": estimate_distinct_count(distinct_sketch(F.col(name))),
        }
        for name in df.columns
    }
    return aggregate_per_column(df, metrics)
