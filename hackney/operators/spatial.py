"""Point-in-polygon join on a grid of square cells.

Each shape's bounding box is cut into grid cells and every point falls in
exactly one cell, so the join is an equi-join on the cell key followed by
an exact containment test on the few shapes sharing that cell.  The cell
table holds ids and boxes only; outlines join by id afterwards, one row per
shape.  The optimizer broadcasts either while its size in bytes allows and
otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions.geo import shape_bbox, shape_contains

DEFAULT_CELL_SIZE = 5000.0


def shape_cells(shapes: DataFrame, key: str, shape: str = "shape",
                cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Id and bounding box of each shape, one row per grid cell that the box touches."""
    boxes = shapes.select(key, shape_bbox(F.col(shape)).alias("_bbox"))

    def cells(axis: str) -> Column:
        return F.explode(F.sequence(*[F.floor(F.col(f"_bbox.{end}_{axis}") / cell_size) for end in ("min", "max")]))

    return boxes.withColumn("_cell_x", cells("x")).withColumn("_cell_y", cells("y"))


def points_in_shapes(points: DataFrame, shapes: DataFrame, key: str, x: str = "x", y: str = "y",
                     shape: str = "shape", cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Pairs of point rows and shape rows where the shape strictly contains the point.

    ``key`` identifies a shape and isn't a column of ``points``.  Points with a
    NULL coordinate match nothing.  A point in a hole is not in the shape.
    Points on an edge may fall either way (the even-odd test assigns a shared
    edge to one side).
    """
    px, py = F.col(x), F.col(y)
    pts = (points.where(px.isNotNull() & py.isNotNull())
           .withColumn("_cell_x", F.floor(px / cell_size)).withColumn("_cell_y", F.floor(py / cell_size)))
    near = pts.join(shape_cells(shapes, key, shape, cell_size), ["_cell_x", "_cell_y"]).where(
        px.between(F.col("_bbox.min_x"), F.col("_bbox.max_x")) & py.between(F.col("_bbox.min_y"), F.col("_bbox.max_y")))
    return near.drop("_cell_x", "_cell_y", "_bbox").join(shapes, key).where(shape_contains(F.col(shape), px, py))
