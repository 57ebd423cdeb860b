"""Spatial aggregation of waste into grid cells about one city block wide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import early_count, item_count, total_value

CELLS_PER_DEGREE = 1000
CELL = ("cell_lat", "cell_long")


def with_grid_cell(items: DataFrame) -> DataFrame:
    """Filter to valid coordinates and add grid cell columns. (0, 0) is excluded because it indicates no GPS fix."""
    lat = F.col("collection_lat")
    long = F.col("collection_long")
    has_valid_position = (
        lat.between(-90, 90) & long.between(-180, 180) & ((lat != 0) | (long != 0))
    )
    return items.filter(has_valid_position).withColumns(
        {
            "cell_lat": F.floor(lat * CELLS_PER_DEGREE).cast("int"),
            "cell_long": F.floor(long * CELLS_PER_DEGREE).cast("int"),
        }
    )


def map_cells(items: DataFrame) -> DataFrame:
    """Return the item, early discard and distinct retailer counts and the total value per grid cell."""
    return (
        with_grid_cell(items)
        .groupBy(*CELL)
        .agg(
            item_count(),
            early_count(),
            F.count_distinct("retailer_detail").alias("retailers"),
            total_value(),
        )
    )
