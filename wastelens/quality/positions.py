"""Detect and repair missing or incorrect coordinates using each retailer's most frequent position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import commonest, finite
from wastelens.functions.text import fold
from wastelens.operators.lookup import lookup_join
from wastelens.reports.places import CELL, CELLS_PER_DEGREE, with_grid_cell

# About five kilometres.
NEAR_DEGREES = 0.05


def modal_positions(items: DataFrame, min_items: int) -> DataFrame:
    """Return the centre of each ``retailer``'s most frequent grid cell, if it has at least ``min_items`` items."""
    modal_cells = (
        with_grid_cell(items.filter(F.col("retailer") != ""))
        .groupBy("retailer", *CELL)
        .count()
        .filter(F.col("count") >= min_items)
        .groupBy("retailer")
        .agg(commonest(F.struct(*CELL), F.col("count")).alias("cell"))
    )
    lat, long = (
        (F.col("cell")[name].cast("double") + 0.5) / CELLS_PER_DEGREE for name in CELL
    )
    return modal_cells.select(
        "retailer", lat.alias("usual_lat"), long.alias("usual_long")
    )


def misplaced_items(raw: DataFrame, min_items: int = 3) -> DataFrame:
    """Return raw items with missing or suspect coordinates, with the ``problem`` and the repaired position.

    ``swapped`` and ``lost_sign`` coordinates are corrected, while ``missing`` and ``no_fix`` are imputed from
    the retailer's modal position. ``far_away`` items are not repaired, as they may come from another branch.
    """
    items = raw.withColumn("retailer", fold(F.col("retailer_detail")))
    lat = finite(F.col("collection_lat"))
    long = finite(F.col("collection_long"))
    modal_position = F.col("usual_lat"), F.col("usual_long")
    finding = (
        F.when(
            lat.isNull() | long.isNull(),
            _position_repair_struct("missing", *modal_position),
        )
        .when(
            (lat == 0) & (long == 0), _position_repair_struct("no_fix", *modal_position)
        )
        .when(F.isnull("usual_lat") | _is_near(lat, long), None)
        .when(_is_near(long, lat), _position_repair_struct("swapped", long, lat))
        .when(_is_near(lat, -long), _position_repair_struct("lost_sign", lat, -long))
        .otherwise(_position_repair_struct("far_away", F.lit(None), F.lit(None)))
    )
    return (
        lookup_join(items, modal_positions(items, min_items), ["retailer"])
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .select(
            "id", "retailer_detail", "collection_lat", "collection_long", "finding.*"
        )
    )


def _is_near(lat: Column, long: Column) -> Column:
    return (F.abs(lat - F.col("usual_lat")) <= NEAR_DEGREES) & (
        F.abs(long - F.col("usual_long")) <= NEAR_DEGREES
    )


def _position_repair_struct(problem: str, lat: Column, long: Column) -> Column:
    return F.struct(
        F.lit(problem).alias("problem"),
        lat.alias("repaired_lat"),
        long.alias("repaired_long"),
    )
