"""Predict the food type from the product name, to impute missing and misspelled values."""

import datetime as dt

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import item_count
from wastelens.models.features import with_features
from wastelens.models.split import split_by_cutoff
from wastelens.schemas import FOOD_KINDS
from wastelens.scratch import materialize

FEATURES = ("food_detail", "retailer_type", "label_type")
# Most hash buckets are empty, so the default smoothing of 1.0 would overwhelm the counts of a rare class.
SMOOTHING = 0.1


def predict_kinds(items: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on items before ``cutoff`` that have a valid food type and add ``predicted_type`` to the rest.

    Naive Bayes needs only counts, so training takes a single pass and does not depend on row order.
    """
    training, holdout = split_by_cutoff(
        items, cutoff, F.col("food_type").isin(*FOOD_KINDS)
    )
    examples = materialize(training.groupBy(*FEATURES, "food_type").agg(item_count()))
    classes = sorted(examples.agg(F.collect_set("food_type")).first()[0])
    if not classes:
        return holdout.withColumn("predicted_type", F.lit(FOOD_KINDS[0]))
    labelled = examples.withColumn(
        "label", F.array_position(F.lit(classes), F.col("food_type")) - 1
    )
    model = NaiveBayes(smoothing=SMOOTHING, weightCol="items").fit(
        with_features(labelled, FEATURES)
    )
    predicted = F.get(F.lit(classes), F.col("prediction").cast("int"))
    return model.transform(with_features(holdout, FEATURES)).select(
        *items.columns, predicted.alias("predicted_type")
    )
