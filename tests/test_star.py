"""Test that items round-trip losslessly through the star schema."""

import pytest

from tests.support import assert_same_rows, make_df, make_item, sample_dir
from wastelens.operators.cleaning import clean_items
from wastelens.plans.queries import dashboard_star_model
from wastelens.plans.star import DIMENSIONS, KEYS, ReferentialIntegrityError, StarModel
from wastelens.sources.tables import processed_items


def assert_lossless(joined_df, items_df) -> None:
    assert_same_rows(joined_df.drop(*KEYS), items_df)
    for dimension in DIMENSIONS:
        dimension_rows = (
            joined_df.select(dimension.key, *dimension.columns).distinct().collect()
        )
        keys = {row[0] for row in dimension_rows}
        assert None not in keys
        assert (
            len(keys) == len({row[1:] for row in dimension_rows}) == len(dimension_rows)
        )


def test_sample_items_round_trip_losslessly(spark):
    data_dir = sample_dir("sf0.001")
    assert_lossless(
        dashboard_star_model(spark, data_dir), processed_items(spark, data_dir)
    )


def test_empty_table_produces_empty_model(spark, empty_dir):
    assert dashboard_star_model(spark, empty_dir).isEmpty()


def test_surrogate_keys_are_unique_and_deterministic_with_hash_collisions(
    spark, lake, awkward_dir, as_if_large
):
    items_df = processed_items(spark, awkward_dir)
    model = StarModel(spark, lake)
    model.build(items_df, key_bits=5)
    assert_lossless(model.read(), items_df)
    initial_rows = model.read().collect()
    assert (
        min(row["product_key"] for row in initial_rows)
        < 0
        <= max(row["product_key"] for row in initial_rows)
    )
    model.build(items_df.repartition(3), key_bits=5)
    assert_same_rows(model.read(), initial_rows)


@pytest.mark.parametrize(
    ("copies", "message"), [(0, "0 dimension rows"), (2, "2 dimension rows")]
)
def test_integrity_check_detects_missing_or_duplicate_dimension_row(
    spark, lake, copies, message
):
    model = StarModel(spark, lake)
    model.build(clean_items(make_df(spark, [make_item()])))
    table = model.dimension(DIMENSIONS[0])
    invalid_df = make_df(
        spark, [table.read().first().asDict()] * copies, table.read().schema
    )
    invalid_df.write.parquet(table.folder, mode="overwrite")
    with pytest.raises(ReferentialIntegrityError, match=message):
        model.check()
