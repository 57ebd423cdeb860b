"""Shared metric definitions that keep reports consistent with each other."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastelens.schemas import DAYS_LEFT, PRICE


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate through sums."""
    return F.when(F.abs(number) < math.inf, number)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def bar_label(count: Column, percentage: Column) -> Column:
    """Format a bar chart label, such as ``12 (34%)``. The percentage is rounded half to even."""
    return F.concat(
        count.cast("string"),
        F.lit(" ("),
        F.rint(percentage).cast("int").cast("string"),
        F.lit("%)"),
    )


def price() -> Column:
    """Return the item price, or null if non-finite. Zero and negative prices are kept and flagged elsewhere."""
    return finite(F.col(PRICE))


def is_early() -> Column:
    """Check whether an item was discarded before its label date."""
    return F.col(DAYS_LEFT) > 0


def item_count() -> Column:
    """Count rows as ``items``."""
    return F.count("*").alias("items")


def early_count() -> Column:
    """Count items discarded before their label date as ``early_items``."""
    return F.count_if(is_early()).alias("early_items")


def total_value() -> Column:
    """Sum finite prices as ``total_value``, which is null if there are none."""
    return F.sum(price()).alias("total_value")


def early_value() -> Column:
    """Sum the prices of items discarded before their label date as ``early_value``."""
    return F.sum(F.when(is_early(), price())).alias("early_value")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column under its existing name, for rolling up partial aggregates."""
    return [F.sum(name).alias(name) for name in columns]


def commonest(value: Column, count: Column) -> Column:
    """Return the group's non-null value with the highest count, breaking ties by ascending code point order."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rank"), value.alias("value"))
        )
    )["value"]
