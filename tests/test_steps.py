"""Test the sort order and error handling of individual steps using synthetic items."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.awkward import write_tables
from tests.support import collect_sorted_values, make_item
from wastelens.steps import queries


@pytest.fixture(scope="module")
def ties_dir(tmp_path_factory) -> str:
    columns = ("retailer_type", "retailer_detail", "food_detail", "label_language")
    rows = [make_item(**dict.fromkeys(columns, value)) for value in "gfeedddcbbaa"]
    return write_tables(tmp_path_factory.mktemp("ties"), {"waste_raw": rows})


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.sort_by_count, "dabecfg"),
        (queries.value_counts, "dabecfg"),
        (queries.category_counts, "dabecfg"),
        (queries.distinct_value_list, "abcdefg"),
    ],
)
def test_steps_sort_rows_and_break_ties_by_value(spark, ties_dir, query, order):
    assert "".join(row[0] for row in query(spark, ties_dir).collect()) == order


def test_strict_parse_quarantines_invalid_date_or_raises(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path,
        {"waste_raw": [make_item(id=1), make_item(id=2, label_date="2024-02-30")]},
    )
    assert collect_sorted_values(
        queries.parse_timestamp_strict(spark, data_dir), "id"
    ) == [1]
    quarantine_path = caplog.records[-1].getMessage().rpartition(" are in ")[2]
    assert collect_sorted_values(spark.read.parquet(quarantine_path), "label_date") == [
        "2024-02-30"
    ]
    with pytest.raises(SparkRuntimeException, match="2024-02-30"):
        queries.parse_timestamp_strict(spark, data_dir, set_aside=False).collect()
