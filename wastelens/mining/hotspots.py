"""Find contiguous areas of high-waste grid cells, such as entire shopping streets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastelens.functions.measures import item_count
from wastelens.operators.components import with_components
from wastelens.operators.lookup import lookup_join
from wastelens.reports.places import CELL, CELLS_PER_DEGREE, with_grid_cell
from wastelens.scratch import materialize

# Cell ids are in row-major order from the south-west. The stride exceeds 360 degrees so that a neighbour
# offset never wraps around to a cell in another row.
_ROW_STRIDE = 400 * CELLS_PER_DEGREE
# East, north-west, north and north-east; edges are undirected, so the other four follow by symmetry.
_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def find_hotspots(items: DataFrame, min_items: int = 10) -> DataFrame:
    """Group adjacent cells with at least ``min_items`` items into hotspots, including diagonal neighbours.

    A hotspot is identified by its southernmost cell, with ties going to the westernmost.
    """
    cells = materialize(
        with_grid_cell(items)
        .groupBy(*CELL)
        .agg(item_count())
        .filter(F.col("items") >= min_items)
        .withColumn(
            "node", F.col("cell_lat").cast("long") * _ROW_STRIDE + F.col("cell_long")
        )
    )
    offsets = cells.select(
        F.col("node").alias("a"), F.explode(F.lit(_NEIGHBOUR_OFFSETS)).alias("step")
    )
    edges = offsets.withColumn("b", F.col("a") + F.col("step")).join(
        cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    members = with_components(cells, edges)
    hotspots = members.groupBy("component").agg(
        F.min_by("cell_lat", "node").alias("hotspot_lat"),
        F.min_by("cell_long", "node").alias("hotspot_long"),
        F.count("*").alias("hotspot_cells"),
        F.sum("items").alias("hotspot_items"),
    )
    return lookup_join(members, hotspots, ["component"]).drop("node", "component")
