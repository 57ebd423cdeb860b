"""Query entry points that run the models on a data directory, training on data before a cutoff date."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wastelens.models.early_discard import predict_early
from wastelens.models.food_type import predict_kinds
from wastelens.models.forecast import forecast_items
from wastelens.models.price import imputed_value_by_food_type, predict_prices
from wastelens.schemas import DAY, PRICE
from wastelens.sources.tables import processed_items

CUTOFF = dt.date(2024, 4, 1)


def predict_food_type(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict the food type of every item outside the training set."""
    predicted = predict_kinds(processed_items(spark, data_dir, keep_id=True), cutoff)
    return predicted.select("id", DAY, "food_detail", "food_type", "predicted_type")


def predict_dollar_value(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict the price of every item outside the training set."""
    predicted = predict_prices(processed_items(spark, data_dir, keep_id=True), cutoff)
    return predicted.select("id", DAY, "food_detail", PRICE, "predicted_value")


def predict_early_discard(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return the early discard probability and actual outcome for each item on or after the cutoff."""
    predicted = predict_early(processed_items(spark, data_dir, keep_id=True), cutoff)
    return predicted.select("id", DAY, "early", "probability")


def forecast_daily_waste(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual daily item counts per food type."""
    return forecast_items(processed_items(spark, data_dir), cutoff)


def estimated_waste_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waste value per food type, with missing prices imputed by the price model."""
    return imputed_value_by_food_type(processed_items(spark, data_dir))
