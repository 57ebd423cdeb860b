"""Column-level audits: schema drift, completeness and spelling variants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from wastelens.functions.measures import commonest, finite
from wastelens.functions.text import fold, strip
from wastelens.operators.reshape import aggregate_per_column, local_table, stack_values
from wastelens.schemas import CATEGORY_COLUMNS, DECLARED_SCHEMA


def compare_schemas(
    spark: SparkSession,
    stage_schemas: Mapping[str, StructType],
    declared_schema: StructType = DECLARED_SCHEMA,
) -> DataFrame:
    """Compare each stage's schema with the declared schema, ignoring column order and nullability."""
    expected = _type_names(declared_schema)
    results = []
    for stage, schema in stage_schemas.items():
        actual = _type_names(schema)
        for name in expected | actual:
            types = expected.get(name), actual.get(name)
            results.append((stage, name, *types, _type_status(*types)))
    result_schema = "stage string, column_name string, expected_type string, actual_type string, status string"
    return local_table(spark, results, result_schema)


def _type_names(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _type_status(expected: str | None, actual: str | None) -> str:
    if actual is None:
        return "missing"
    if expected is None:
        return "undeclared"
    return "ok" if expected == actual else "wrong_type"


def completeness(df: DataFrame) -> DataFrame:
    """Profile each column: null count, plus blanks, padding and max length for strings and min/max for numbers."""
    return aggregate_per_column(
        df, {field.name: _completeness_metrics(field) for field in df.schema}
    )


def _completeness_metrics(field: StructField) -> dict[str, Column]:
    value = F.col(field.name)
    null_lit = F.lit(None)
    metrics = {
        "null_rows": F.count_if(value.isNull()),
        "blank_rows": null_lit.cast("long"),
        "padded_rows": null_lit.cast("long"),
        "max_length": null_lit.cast("int"),
        "min_value": null_lit.cast("double"),
        "max_value": null_lit.cast("double"),
    }
    if isinstance(field.dataType, StringType):
        trimmed = strip(value)
        metrics["blank_rows"] = F.count_if(trimmed == "")
        metrics["padded_rows"] = F.count_if((trimmed != "") & (trimmed != value))
        metrics["max_length"] = F.max(F.length(value))
    elif isinstance(field.dataType, NumericType):
        finite_value = finite(value.cast("double"))
        metrics["min_value"] = F.min(finite_value)
        metrics["max_value"] = F.max(finite_value)
    return metrics


def spelling_variants(
    raw_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Find categories with multiple spellings that differ only in case or whitespace."""
    value_counts = stack_values(raw_df, columns).groupBy("column_name", "value").count()
    return (
        value_counts.groupBy("column_name", fold(F.col("value")).alias("folded"))
        .agg(
            # Exclude blanks in the aggregate, because a filter would be pushed down and normalize every input row.
            F.count_if(fold(F.col("value")) != "").alias("spellings"),
            F.sum("count").alias("row_count"),
            commonest(F.col("value"), F.col("count")).alias("commonest"),
            F.max("count").alias("commonest_rows"),
        )
        .filter(F.col("spellings") > 1)
    )
