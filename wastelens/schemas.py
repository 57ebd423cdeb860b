"""Schemas and column names for the jobs' input and output tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# One row per discarded item, as recorded by a collector. Both date columns stay strings until validated:
# reading them as dates would silently coerce "2024-01" to January 1.
RAW_SCHEMA = _schema(
    id=LongType(),
    image_id=StringType(),
    date_collected=StringType(),
    retailer_type=StringType(),
    retailer_detail=StringType(),
    food_type=StringType(),
    food_detail=StringType(),
    label_type=StringType(),
    label_language=StringType(),
    label_date=StringType(),
    approximate_dollar_value=DoubleType(),
    collection_lat=DoubleType(),
    collection_long=DoubleType(),
    label_explanation=StringType(),
)

# The twelve-column schema published to consumers of the dataset.
DECLARED_SCHEMA = _schema(
    date_collected=DateType(),
    retailer_type=StringType(),
    retailer_detail=StringType(),
    food_type=StringType(),
    food_detail=StringType(),
    label_type=StringType(),
    label_language=StringType(),
    label_date=DateType(),
    approximate_dollar_value=DoubleType(),
    collection_lat=DoubleType(),
    collection_long=DoubleType(),
    label_explanation=StringType(),
)

DAY = "date_collected"
PRICE = "approximate_dollar_value"
# Keep the misspelling: dashboards depend on this column name.
DAYS_LEFT = "no_days_untill_expire"

RAW_COLUMNS = tuple(RAW_SCHEMA.names)
# Columns that are parsed, dropped and title-cased during cleaning.
DATE_COLUMNS = ("date_collected", "label_date")
DROPPED_COLUMNS = ("id", "image_id", "label_explanation")
TITLE_CASE_COLUMNS = ("retailer_type", "food_type", "food_detail")
# Categorical columns retained after cleaning. Profiling also covers the free-text label explanation.
CATEGORY_COLUMNS = (
    "retailer_type",
    "retailer_detail",
    "food_type",
    "food_detail",
    "label_type",
    "label_language",
)
PROFILED_COLUMNS = (*CATEGORY_COLUMNS, "label_explanation")
# The four food_type values, as spelled after cleaning.
FOOD_KINDS = ("Perishable", "Ready-to-eat", "Packaged", "Shelf Stable")

PROCESSED_SCHEMA = StructType(
    [field for field in DECLARED_SCHEMA if field.name not in DROPPED_COLUMNS]
    + [StructField(DAYS_LEFT, IntegerType())]
)

# A change event: either a full-row upsert or a delete (withdrawal) of an item.
UPDATE_SCHEMA = StructType(
    [
        *_schema(
            update_id=LongType(), sent_at=TimestampNTZType(), withdrawn=BooleanType()
        ),
        *RAW_SCHEMA,
    ]
)
FILE_SCHEMA = _schema(
    file_id=LongType(), file_name=StringType(), received_at=TimestampNTZType()
)
LINE_SCHEMA = _schema(file_id=LongType(), line_no=LongType(), line_text=StringType())
ARCHIVE_SCHEMA = _schema(
    archive_id=LongType(), archive_name=StringType(), zip_bytes=BinaryType()
)
FACTOR_SCHEMA = _schema(
    factor_id=LongType(),
    product=StringType(),
    valid_from=DateType(),
    kg_co2e_per_dollar=DoubleType(),
)
