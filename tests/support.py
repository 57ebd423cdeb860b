"""Helpers for building small test inputs and comparing results regardless of row order."""

import contextlib
import csv
import datetime as dt
import io
import math
import os
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wastelens.operators.cleaning import clean_items
from wastelens.operators.lookup import BROADCAST_LIMIT_SETTING
from wastelens.schemas import FILE_SCHEMA, LINE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from wastelens.sources.tables import TABLE_SCHEMAS, table_path
from wastelens.statements import load_statement

HEADER = ",".join(RAW_COLUMNS)
RECEIVED_AT = dt.datetime(2024, 3, 1, 12)
# Disable broadcasts and partition coalescing so small inputs exercise the same code paths as large ones.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_item(**overrides) -> dict:
    """Build a synthetic raw item from valid defaults and the given column overrides."""
    defaults = {
        "id": 1,
        "image_id": "0042",
        "date_collected": "2024-03-01",
        "retailer_type": "corner shop",
        "retailer_detail": "Sample Grocer",
        "food_type": "perishable",
        "food_detail": "yogurt",
        "label_type": "safety",
        "label_language": "use by",
        "label_date": "2024-03-03",
        "approximate_dollar_value": 2.5,
        "collection_lat": 40.5,
        "collection_long": -73.5,
        "label_explanation": None,
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def update(update_id: int, sent_at: str, withdrawn: bool = False, **overrides) -> dict:
    """Build an update message for an item from ``make_item``."""
    metadata = {
        "update_id": update_id,
        "sent_at": dt.datetime.fromisoformat(sent_at),
        "withdrawn": withdrawn,
    }
    return metadata | make_item(**overrides)


def record(
    columns: Sequence[str] = RAW_COLUMNS, quote_all: bool = False, **overrides
) -> str:
    """Serialize an item from ``make_item`` as a single CSV record."""
    values = make_item(**overrides)
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, quoting=quoting).writerow(values.get(name) for name in columns)
    return buffer.getvalue().removesuffix("\r\n")


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive with the given members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str = RAW_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the raw item schema by default."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def processed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Clean raw items, keeping the ``id`` column."""
    return clean_items(make_df(spark, rows), drop=["image_id", "label_explanation"])


def make_sheet_rows(
    files: Mapping[str, Sequence[str]],
    received_at: Mapping[str, dt.datetime] | None = None,
) -> tuple[list[dict], list[dict]]:
    """Build file metadata rows and line rows for the given files, assigning sequential file IDs from 1."""
    file_rows, line_rows = [], []
    for file_id, (name, texts) in enumerate(files.items(), start=1):
        file_rows.append(
            {
                "file_id": file_id,
                "file_name": name,
                "received_at": (received_at or {}).get(name, RECEIVED_AT),
            }
        )
        line_rows += [
            {"file_id": file_id, "line_no": n, "line_text": text}
            for n, text in enumerate(texts, start=1)
        ]
    return file_rows, line_rows


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue().partition("\n+- == Initial Plan ==")[0]


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, keyed by relative path."""
    paths = (path for path in Path(directory).rglob("*.parquet") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def get_table_file_mtimes(df: DataFrame) -> dict[Path, int]:
    """Return the modification time of each input file of a DataFrame, keyed by path."""
    paths = (Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    return {path: path.stat().st_mtime_ns for path in paths}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def expected_processed_rows(data_dir: str) -> duckdb.DuckDBPyRelation:
    """Compute the expected processed items for ``data_dir`` in DuckDB, independently of Spark."""
    return connect_duckdb(data_dir).sql(
        load_statement("wastelens.plans", "process_waste_data")
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result for ``sql``."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = zip(
            *(values.to_pylist() for values in rows.toArrow().columns), strict=True
        )

    def get_sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=get_sort_key,
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
