"""Nearest points around given places, by growing grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.operators.ranking import top_k_per_group


def nearest_points(places: DataFrame, points: DataFrame, key: str, group: str, groups: list[str], point: str, k: int) -> DataFrame:
    """(key, group, rank, point, distance) of the ``k`` points of each group nearest to each place.

    ``places`` has a unique ``key``, x and y; ``points`` have ``group``, a ``point``
    id, x and y.  ``groups`` are the groups to search.  Ties go to the lower id.  A place looks at its own grid cell and
    the eight around it.  That is enough once its k-th point is no further than
    the cell is wide; places where it isn't look again on a grid twice as wide.  So
    no place is compared with all points unless they are too few or far away.
    """
    points = points.select(group, point, F.col("x").alias("point_x"), F.col("y").alias("point_y")).dropna().distinct().checkpoint()
    places = places.select(key, "x", "y").dropna().checkpoint()
    everywhere = points.select("point_x", "point_y").union(places.select("x", "y"))
    ends = everywhere.agg(F.max("point_x") - F.min("point_x"), F.max("point_y") - F.min("point_y"), F.count("*")).first()
    widest = max(ends[0] or 0.0, ends[1] or 0.0)
    # The first cells hold a few times k points on average.
    cell_size = max(widest * (4 * k * len(groups) / max(ends[2], 1)) ** 0.5, 1e-6)

    waiting = places.withColumn(group, F.explode(F.array(*map(F.lit, groups))))
    found = None
    while True:
        near = [F.explode(F.sequence(F.floor(F.col(c) / cell_size) - 1, F.floor(F.col(c) / cell_size) + 1)) for c in ("x", "y")]
        cells = waiting.withColumn("cell_x", near[0]).withColumn("cell_y", near[1])
        celled = points.withColumn("cell_x", F.floor(F.col("point_x") / cell_size)).withColumn("cell_y", F.floor(F.col("point_y") / cell_size))
        pairs = celled.join(cells, [group, "cell_x", "cell_y"]).select(
            key, group, point, F.hypot(F.col("point_x") - F.col("x"), F.col("point_y") - F.col("y")).alias("distance"))
        ranked = top_k_per_group(pairs, [key, group], [F.col("distance"), F.col(point)], k)
        last = cell_size > widest
        done = ranked if last else ranked.join(
            ranked.where((F.col("rank") == k) & (F.col("distance") <= cell_size)).select(key, group), [key, group], "left_semi")
        done = done.select(key, group, "rank", point, "distance").checkpoint()
        found = done if found is None else found.unionByName(done)
        waiting = waiting.join(done.select(key, group).distinct(), [key, group], "left_anti").checkpoint()
        if last or waiting.isEmpty():
            return found
        cell_size *= 2
