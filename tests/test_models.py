"""Tests for model accuracy on held-out sample data and robustness to synthetic edge cases."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_sorted_values,
    make_item,
    processed,
    sample_dir,
)
from wastelens.models import queries
from wastelens.models.early_discard import predict_early
from wastelens.models.food_type import predict_kinds
from wastelens.models.forecast import forecast_items
from wastelens.models.price import imputed_value_by_food_type, predict_prices
from wastelens.models.queries import CUTOFF
from wastelens.schemas import DAY, DAYS_LEFT, FOOD_KINDS, PRICE
from wastelens.sources.tables import processed_items

LATER_DATES = {"date_collected": "2024-04-02", "label_date": "2024-04-05"}
MODELS = [
    (predict_kinds, "predicted_type"),
    (predict_prices, "predicted_value"),
    (predict_early, "probability"),
]


def test_food_type_model_meets_accuracy_threshold(spark):
    predictions_pdf = queries.predict_food_type(spark, sample_dir("sf0.01")).toPandas()
    labelled_pdf = predictions_pdf[predictions_pdf["food_type"].isin(FOOD_KINDS)]
    assert (labelled_pdf["food_type"] == labelled_pdf["predicted_type"]).mean() >= 0.9


def test_early_discard_model_meets_auc_threshold_and_matches_base_rate(spark):
    predictions_pdf = queries.predict_early_discard(
        spark, sample_dir("sf0.01")
    ).toPandas()
    n_early = predictions_pdf["early"].sum()
    n_late = (~predictions_pdf["early"]).sum()
    auc = (
        predictions_pdf["probability"].rank()[predictions_pdf["early"]].sum()
        - n_early * (n_early + 1) / 2
    ) / (n_early * n_late)
    assert auc >= 0.75
    assert predictions_pdf["probability"].mean() == pytest.approx(
        predictions_pdf["early"].mean(), abs=0.05
    )


def test_forecast_reproduces_weekly_seasonality_from_short_history(spark):
    days = [CUTOFF + dt.timedelta(offset) for offset in range(-14, 28)]
    rows = [
        make_item(date_collected=str(day))
        for day in days
        for _ in range(6 - day.weekday())
    ]
    forecast = forecast_items(processed(spark, rows), CUTOFF).collect()
    assert len(forecast) == 112
    assert [row["forecast_items"] for row in forecast] == pytest.approx(
        [row["actual_items"] for row in forecast]
    )


def test_forecast_uses_older_history_but_ignores_outlier_dates(spark):
    recent_rows = [
        make_item(date_collected=str(CUTOFF - dt.timedelta(age)))
        for age in range(1, 15)
    ] * 10

    def run_forecast(*extra_days: str) -> list[float]:
        rows = recent_rows + [make_item(date_collected=day) for day in extra_days]
        return collect_sorted_values(
            forecast_items(processed(spark, rows), CUTOFF), "forecast_items"
        )

    assert run_forecast("2023-11-06") != pytest.approx(run_forecast(), rel=1e-3)
    assert run_forecast("2000-01-01") == pytest.approx(run_forecast())


def test_tokens_after_comma_affect_predicted_price(spark):
    prices = {"yogurt": 2.0, "yogurt, twin pack": 4.0, "rice": 1.5}
    rows = [
        make_item(food_detail=name, **{PRICE: price}) for name, price in prices.items()
    ] * 200
    items_df = processed(
        spark, [*rows, make_item(food_detail="rice, twin pack", **LATER_DATES)]
    )
    assert collect_sorted_values(
        predict_prices(items_df, CUTOFF), "predicted_value"
    ) == [pytest.approx(3, rel=0.05)]


@pytest.mark.parametrize(
    ("model", "output", "target", "other_value"),
    [
        (predict_kinds, "predicted_type", "food_type", "Packaged"),
        (predict_prices, "predicted_value", PRICE, 999.0),
        (predict_early, "probability", DAYS_LEFT, 5),
        (forecast_items, "forecast_items", "food_type", "Packaged"),
    ],
)
def test_no_target_leakage_from_holdout_period(
    spark, awkward_dir, model, output, target, other_value
):
    items_df = processed_items(spark, awkward_dir).dropna(subset=[DAYS_LEFT])
    altered_df = items_df.withColumn(
        target, F.when(F.col(DAY) >= CUTOFF, other_value).otherwise(F.col(target))
    )
    assert_same_rows(
        model(altered_df, CUTOFF).select(DAY, output),
        model(items_df, CUTOFF).select(DAY, output),
    )


@pytest.mark.parametrize(
    ("model", "expected"), list(zip(MODELS, ["Perishable", None, None], strict=True))
)
def test_handles_empty_training_set(spark, model, expected):
    predict, output_col = model
    assert collect_sorted_values(
        predict(
            processed(spark, [make_item(food_type="packaged", **LATER_DATES)]), CUTOFF
        ),
        output_col,
    ) == [expected]


@pytest.mark.parametrize(
    ("model", "expected"), list(zip(MODELS, ["Shelf Stable", 2.5, 1.0], strict=True))
)
def test_handles_single_training_row(spark, model, expected):
    predict, output_col = model
    items_df = processed(
        spark,
        [
            make_item(food_type="shelf stable"),
            make_item(food_detail=None, retailer_detail=None, **LATER_DATES),
        ],
    )
    assert_same_rows(predict(items_df, CUTOFF).select(output_col), [(expected,)])


def test_forecast_is_zero_without_history(spark, empty_dir):
    assert (
        collect_sorted_values(
            queries.forecast_daily_waste(spark, empty_dir), "forecast_items"
        )
        == [0.0] * 112
    )


def test_imputes_missing_prices_from_same_product(spark):
    priced_rows = [
        make_item(food_detail="steak", **{PRICE: 20.0}),
        make_item(food_detail="roll", **{PRICE: 1.0}),
    ] * 200
    unpriced_rows = [
        make_item(food_detail="Acme STEAK", **{PRICE: value})
        for value in (None, 0.0, math.nan)
    ]
    (row,) = imputed_value_by_food_type(
        processed(spark, priced_rows + unpriced_rows)
    ).collect()
    assert row[:4] == ("Perishable", 403, 400, 4200.0)
    assert row["estimated_value"] == pytest.approx(60, rel=0.05)
    assert row["total_value"] == pytest.approx(
        row["recorded_value"] + row["estimated_value"]
    )
