"""Predict the probability that an item is discarded before its label date."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import is_early, item_count, sum_columns
from wastelens.functions.text import fold
from wastelens.models.features import with_features
from wastelens.models.split import split_by_cutoff
from wastelens.operators.lookup import lookup_join
from wastelens.operators.training import save_and_reload_model, repartition_for_training
from wastelens.schemas import DAYS_LEFT
from wastelens.scratch import materialize

FEATURES = ("label_type", "label_language", "food_type", "retailer_type")
# Prior precision (inverse variance) of a retailer's log-odds offset; higher values shrink it towards zero.
RETAILER_PRIOR = 4.0
ITERATIONS = 20


def predict_early(items: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on items before ``cutoff`` and add ``early`` and its predicted ``probability`` to the later ones.

    Items with a null ``DAYS_LEFT`` are dropped. A logistic regression covers the label, food type and retailer
    type. Retailer cardinality grows with the data and would not fit in one coefficient vector, so per-retailer
    offsets are kept in a DataFrame and joined at scoring time.
    """
    labelled = items.dropna(subset=[DAYS_LEFT]).withColumn("early", is_early())
    training, holdout = split_by_cutoff(labelled, cutoff, F.lit(True))
    retailer_key = {"retailer": fold(F.col("retailer_detail"))}
    by_retailer = materialize(
        training.groupBy("retailer_detail", *FEATURES, "early").agg(item_count())
    )
    pooled = by_retailer.groupBy(
        *FEATURES, F.col("early").cast("double").alias("label")
    ).agg(*sum_columns("items"))
    examples = repartition_for_training(
        with_features(pooled, FEATURES), [*FEATURES, "label"]
    )
    if examples is None:
        return holdout.select(
            *labelled.columns, F.lit(None).cast("double").alias("probability")
        )
    reg_param = 1 / examples.agg(F.sum("items")).first()[0]
    regression = LogisticRegression(
        weightCol="items", regParam=reg_param, standardization=False, maxIter=ITERATIONS
    )
    model = save_and_reload_model(items.sparkSession, regression.fit(examples))
    retailer_offsets = _fit_retailer_offsets(
        _with_log_odds(by_retailer.withColumns(retailer_key), model)
    )
    probability = _sigmoid(F.col("log_odds") + F.zeroifnull("habit"))
    scored = lookup_join(
        _with_log_odds(holdout.withColumns(retailer_key), model),
        retailer_offsets,
        ["retailer"],
    )
    return scored.select(*labelled.columns, probability.alias("probability"))


def _with_log_odds(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    scored = model.transform(with_features(df, FEATURES))
    return scored.select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("log_odds")
    )


def _fit_retailer_offsets(scored: DataFrame) -> DataFrame:
    """Estimate each retailer's log-odds offset from the regression with one Newton step from a prior of zero."""
    probability = _sigmoid(F.col("log_odds"))
    gradient = F.sum(F.col("items") * (F.col("early").cast("double") - probability))
    fisher_information = F.sum(F.col("items") * probability * (1 - probability))
    return scored.groupBy("retailer").agg(
        (gradient / (fisher_information + RETAILER_PRIOR)).alias("habit")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
