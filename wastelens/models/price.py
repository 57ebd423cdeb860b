"""Predict item prices from the product and retailer type, to impute missing prices when valuing the waste."""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import item_count, price
from wastelens.models.features import with_features
from wastelens.models.split import split_by_cutoff
from wastelens.operators.training import repartition_for_training

FEATURES = ("food_detail", "food_type", "retailer_type")
# Regularization pseudo-count: each coefficient shrinks towards zero as if this many items had shown no effect.
PRIOR_ITEMS = 2.0
ITERATIONS = 25


def is_priced() -> Column:
    """Return whether an item has a positive price and can be used for training."""
    return price() > 0


def predict_prices(items: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on priced items before ``cutoff`` and add ``predicted_value`` to the rest."""
    return with_predicted_price(*split_by_cutoff(items, cutoff, is_priced()))


def with_predicted_price(training: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_value`` to ``df``; it is null only if there is no training data.

    Product, brand and retailer type have multiplicative effects, so this fits a ridge regression on log price.
    That also dampens outliers that are off by a factor of 100. Predictions are clipped to the training range.
    """
    groups = training.groupBy(*FEATURES).agg(
        item_count(), F.avg(F.log(price())).alias("label")
    )
    examples = repartition_for_training(with_features(groups, FEATURES), FEATURES)
    if examples is None:
        return df.withColumn("predicted_value", F.lit(None).cast("double"))
    count, min_label, max_label = examples.agg(
        F.sum("items"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return df.withColumn("predicted_value", F.exp(F.lit(min_label)))
    regression = LinearRegression(
        weightCol="items",
        regParam=PRIOR_ITEMS / count,
        standardization=False,
        maxIter=ITERATIONS,
        solver="l-bfgs",
    )
    scored = regression.fit(examples).transform(with_features(df, FEATURES))
    clipped = F.greatest(F.lit(min_label), F.least("prediction", F.lit(max_label)))
    return scored.select(*df.columns, F.exp(clipped).alias("predicted_value"))


def imputed_value_by_food_type(items: DataFrame) -> DataFrame:
    """Return the waste value per food type, imputing a price for each item without a valid one."""
    has_price = is_priced().eqNullSafe(True)
    recorded = items.filter(has_price).select("food_type", price().alias("recorded"))
    imputed = with_predicted_price(
        items.filter(has_price), items.filter(~has_price)
    ).select("food_type", "predicted_value")
    return (
        recorded.unionByName(imputed, allowMissingColumns=True)
        .groupBy("food_type")
        .agg(
            item_count(),
            F.count("recorded").alias("priced_items"),
            F.sum("recorded").alias("recorded_value"),
            F.sum("predicted_value").alias("estimated_value"),
            F.sum(F.coalesce("recorded", "predicted_value")).alias("total_value"),
        )
    )
