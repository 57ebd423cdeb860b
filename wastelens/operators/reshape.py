"""Unpivoting columns into rows, so that a multi-column report needs one scan instead of one per column."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def stack_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into one ``column_name``/``value`` row per non-null cell, retaining the ``keep`` columns."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").filter(
        F.isnotnull("value")
    )


def aggregate_per_column(
    df: DataFrame,
    metrics: Mapping[str, Mapping[str, Column]],
    label: str = "column_name",
) -> DataFrame:
    """Aggregate the whole DataFrame and return one row per entry in ``metrics``, even if the input is empty."""
    entries = [
        F.struct(
            F.lit(name).alias(label),
            *(expr.alias(metric) for metric, expr in aggregates.items())
        )
        for name, aggregates in metrics.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def local_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few rows of metadata, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
