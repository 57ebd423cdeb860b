"""Data quality queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wastelens.operators.cleaning import date_check_counts
from wastelens.plans.process import read_processed
from wastelens.plans.sandbox import processed_lake
from wastelens.quality import columns, dates, deliveries, duplicates
from wastelens.quality.archives import audit_archives
from wastelens.quality.labels import type_conflicts
from wastelens.quality.positions import misplaced_items
from wastelens.quality.prices import price_outliers
from wastelens.quality.sampling import sample_by_food_type
from wastelens.schemas import DATE_COLUMNS
from wastelens.sources.lake import DEFAULT_TABLE, Lake, write_and_read_back
from wastelens.sources.tables import (
    delivered_sheets,
    processed_items,
    raw_items,
    read_table,
    table_path,
)


def rejected_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows rejected by date validation and those retained with an unparseable date."""
    return raw_items(spark, data_dir).agg(*date_check_counts())


def date_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with invalid dates and return their ids, dates and failure reasons."""
    quarantine_path = Lake.scratch(spark).quarantine(DEFAULT_TABLE, "bad_dates")
    quarantined_rows = write_and_read_back(
        dates.rows_with_bad_dates(raw_items(spark, data_dir)), quarantine_path
    )
    return quarantined_rows.select(
        "id", *DATE_COLUMNS, "collected_status", "label_status", "outcome"
    )


def date_check_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where the job's and the analyst's date validation rules disagree."""
    return dates.check_disagreements(raw_items(spark, data_dir))


def date_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of both date columns and count the valid values per format."""
    return dates.profile_date_formats(raw_items(spark, data_dir))


def date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired dates for rows where parsing fails only because of padding or an alternative format."""
    return dates.repairable_rows(raw_items(spark, data_dir))


def date_check_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much date validation biases each food type's share of waste."""
    return dates.bias_by_food_type(raw_items(spark, data_dir))


def mistyped_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collection dates with a likely year typo, along with the corrected date."""
    return dates.find_year_typos(processed_items(spark, data_dir))


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column types in the stored raw and processed files with the declared schema."""
    raw = spark.read.parquet(table_path(data_dir, "waste_raw"))
    processed = read_processed(spark, processed_lake(spark, data_dir))
    return columns.compare_schemas(
        spark, {"raw": raw.schema, "processed": processed.schema}
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, maximum length and numeric range for each raw column."""
    return columns.completeness(raw_items(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with spelling variants that differ only in case or whitespace."""
    return columns.spelling_variants(raw_items(spark, data_dir))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids and the columns in which their rows conflict."""
    return duplicates.repeated_ids(raw_items(spark, data_dir))


def deduplicate_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated raw table and return its rows with their occurrence counts."""
    output_path = Lake.scratch(spark).raw(f"{DEFAULT_TABLE}_deduplicated")
    return write_and_read_back(
        duplicates.deduplicate_rows(raw_items(spark, data_dir)), output_path
    )


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose price is an outlier relative to the product median."""
    return price_outliers(processed_items(spark, data_dir, keep_id=True))


def position_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with missing, swapped or otherwise incorrect coordinates, along with the repaired position."""
    return misplaced_items(raw_items(spark, data_dir))


def label_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label types that conflict with the label wording, along with their frequency."""
    return type_conflicts(raw_items(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of up to 100 raw items per food type."""
    return sample_by_food_type(raw_items(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header layouts used by the source CSV files."""
    return deliveries.header_layouts(delivered_sheets(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source CSV file from its values."""
    return deliveries.infer_types(delivered_sheets(spark, data_dir))


def source_to_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, skipped, malformed, removed and loaded lines of each source file."""
    return deliveries.reconcile_line_counts(delivered_sheets(spark, data_dir))


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded archive is readable, its contents and any earlier archive it duplicates."""
    return audit_archives(read_table(spark, data_dir, "source_archives"))
