"""Audits of delivered sheets: header layouts, type inference and line count reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.dates import has_day_length, is_day
from wastelens.functions.fields import unescape
from wastelens.functions.text import matches_fully
from wastelens.schemas import DATE_COLUMNS, RAW_COLUMNS
from wastelens.sources.sheets import Sheets, is_record, is_well_formed, raw_field


def header_layouts(sheets: Sheets) -> DataFrame:
    """Summarize each distinct header: file count, first and last received time, and drift from the raw schema."""
    actual = F.col("header_names")
    expected = F.lit(list(RAW_COLUMNS))
    return (
        sheets.headers()
        .groupBy("header_names")
        .agg(
            F.count("*").alias("files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumns(
            {
                "missing_columns": F.array_except(expected, actual),
                "extra_columns": F.filter(
                    actual, lambda name: ~F.array_contains(expected, name)
                ),
            }
        )
    )


def infer_types(sheets: Sheets) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each sheet, or ``void`` if it is empty.

    A single outlier changes the inferred type, which is why ingestion uses a declared schema instead.
    """
    cells = (
        sheets.records()
        .filter(is_well_formed())
        .select("file_id", F.posexplode("fields").alias("pos", "text"))
    )
    text = F.col("text")
    checks = {
        "bigint": matches_fully(text, r"-?\d{1,18}"),
        "double": matches_fully(text, r"-?\d++(?:\.\d++)?"),
        "date": is_day(text),
    }
    # Most cells start with a letter, so one cheap comparison short-circuits all three pattern matches.
    precheck = text < "A"
    type_stats = (
        cells.filter(text != "")
        .groupBy("file_id", "pos")
        .agg(
            F.count("*").alias("filled"),
            *(F.every(precheck & check).alias(name) for name, check in checks.items())
        )
    )
    narrowest_type = F.coalesce(
        *(F.when(F.col(name), name) for name in checks), F.lit("string")
    )
    columns = sheets.headers().select("file_id", F.posexplode("header_names"))
    return columns.join(type_stats, ["file_id", "pos"], "left").select(
        "file_id",
        (F.col("pos") + 1).alias("position"),
        F.col("col").alias("column_name"),
        F.zeroifnull("filled").alias("filled"),
        F.when(F.isnull("filled"), "void")
        .otherwise(narrowest_type)
        .alias("inferred_type"),
    )


def reconcile_line_counts(sheets: Sheets) -> DataFrame:
    """Count each delivered file's lines by pipeline outcome, from ingestion to the warehouse load."""
    outcomes = _line_outcomes()
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in outcomes.items())
    )
    counts = (
        sheets.all_lines()
        .select("file_id", outcome.alias("fate"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes)
        )
    )
    return (
        sheets.files.select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0, ["line_count", *outcomes])
    )


def _line_outcomes() -> dict[str, Column]:
    """Return the condition for each line outcome, in precedence order. The first match applies."""
    collected_length_ok, label_length_ok = (
        has_day_length(unescape(raw_field(name))) for name in DATE_COLUMNS
    )
    return {
        "refused_lines": F.isnull("width"),
        "skipped_lines": ~is_record(),
        "malformed_lines": ~is_well_formed(),
        "removed_rows": ~(collected_length_ok & label_length_ok),
        "loaded_rows": F.lit(True),
    }
