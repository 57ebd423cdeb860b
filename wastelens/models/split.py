"""Time-based train/holdout split, so that models only score rows they were not trained on."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.schemas import DAY


def split_by_cutoff(
    items: DataFrame, cutoff: dt.date, train_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows before ``cutoff`` that match ``train_filter``, and all other rows, including null dates."""
    is_training = (train_filter & (F.col(DAY) < cutoff)).eqNullSafe(True)
    return items.filter(is_training), items.filter(~is_training)
