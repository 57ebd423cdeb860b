"""Training data preparation for MLlib and reproducible k-means fitting."""

import math
from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastelens.scratch import materialize, new_folder

ROWS_PER_TASK = 100_000
_POINTS_PER_CLUSTER = 5

Fitted = TypeVar("Fitted", bound=Model)


def repartition_for_training(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Materialize ``df`` with deterministic partitioning and row order, or return ``None`` if it is empty.

    MLlib's seeded sampling and its sums depend on the data layout, so a seed alone does not make a fit
    reproducible. ``key`` must be unique.
    """
    df = materialize(df)
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    return (
        materialize(df.repartition(num_partitions, *key).sortWithinPartitions(*key))
        if num_partitions
        else None
    )


def save_and_reload_model(spark: SparkSession, model: Fitted) -> Fitted:
    """Save the model to the shared folder and reload it for scoring.

    A freshly fitted model references the session through its training summary, and a session that has
    observed any metrics cannot be serialized for tasks.
    """
    model_path = new_folder(spark, "model")
    model.save(model_path)
    return type(model).load(model_path)


def with_clusters(
    df: DataFrame, key: Sequence[str], num_clusters: int, seed: int, **options: str
) -> DataFrame:
    """Add a zero-based ``cluster`` id by running k-means on the ``features`` column.

    MLlib fails unless initialization finds k distinct points. For data with few distinct points, k is therefore
    capped at their count, and initialization runs one step per cluster.
    """
    train_df = repartition_for_training(df, key)
    threshold = _POINTS_PER_CLUSTER * num_clusters
    num_distinct = (
        0
        if train_df is None
        else train_df.select(F.xxhash64("features")).distinct().limit(threshold).count()
    )
    if num_distinct < 2:
        return df.withColumn("cluster", F.lit(0))
    kmeans = KMeans(
        k=min(num_clusters, num_distinct), seed=seed, predictionCol="cluster", **options
    )
    if num_distinct < threshold:
        kmeans.setInitSteps(kmeans.getK())
    return kmeans.fit(train_df).transform(train_df)
