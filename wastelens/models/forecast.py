"""Forecast daily item counts for the coming weeks."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastelens.functions.measures import item_count, sum_columns
from wastelens.schemas import DAY, FOOD_KINDS

# Half-lives of the exponential decay, in weeks.
LEVEL_HALF_LIFE = 2
SEASONALITY_HALF_LIFE = 26
_DAYS_PER_WEEK = 7


def forecast_items(
    items: DataFrame, cutoff: dt.date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual item counts per food type and day, starting at ``cutoff``.

    The forecast is the food type's daily mean times a day-of-week factor. Both are estimated from all earlier days
    with exponentially decaying weights. Decay is fast for the mean and slow for the weekly seasonality, which
    reflects the collectors' routine and is shared by all food types. A day with no items counts as zero, but an
    entirely empty week is treated as missing, so an old outlier date does not add years of zeros. Only the daily
    counts are shuffled.
    """
    end = cutoff + dt.timedelta(days=horizon_days)
    collected = items.filter((F.col(DAY) < end) & F.col("food_type").isin(*FOOD_KINDS))
    calendar = items.sparkSession.range(horizon_days).select(
        F.explode(F.lit(list(FOOD_KINDS))).alias("food_type"),
        F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias(DAY),
        F.lit(0).alias("items"),
    )
    counts = collected.groupBy("food_type", DAY).agg(item_count())
    series = (
        counts.unionByName(calendar)
        .groupBy("food_type", DAY)
        .agg(*sum_columns("items"))
    )
    # Age is 0 on the day before the cutoff. Later days have a null age and therefore no weight.
    age = F.when(F.col(DAY) < cutoff, F.datediff(F.lit(cutoff), DAY) - 1)
    series_with_age = series.withColumns(
        {"age": age, "week": F.floor(age / _DAYS_PER_WEEK)}
    )
    global_window = Window.partitionBy()
    observed_days = F.least(
        F.lit(_DAYS_PER_WEEK),
        F.max("age").over(global_window) - F.col("week") * _DAYS_PER_WEEK + 1,
    )
    weighted = series_with_age.withColumns(
        {
            "weeks_back": F.col("week") - F.min("week").over(global_window),
            "days": observed_days / F.count("*").over(Window.partitionBy("week")),
        }
    )

    level = F.try_divide(
        _decayed_sum("items", LEVEL_HALF_LIFE).over(Window.partitionBy("food_type")),
        _decayed_sum("days", LEVEL_HALF_LIFE).over(global_window),
    )
    seasonal = _decayed_sum("items", SEASONALITY_HALF_LIFE)
    factor = _DAYS_PER_WEEK * F.try_divide(
        seasonal.over(Window.partitionBy(F.weekday(DAY))), seasonal.over(global_window)
    )
    return weighted.select(
        "food_type",
        DAY,
        F.col("items").alias("actual_items"),
        F.zeroifnull(level * factor).alias("forecast_items"),
    ).filter(F.col(DAY) >= cutoff)


def _decayed_sum(column: str, half_life: float) -> Column:
    return F.sum(F.col(column) * F.pow(0.5, F.col("weeks_back") / half_life))
