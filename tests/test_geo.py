"""Point parsing, projections, point-in-polygon and centroids."""

import math
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hackney.functions.geo import (lonlat_to_stateplane_ft, parse_point, parse_shape, shape_centroid,
                                   shape_contains, stateplane_ft_to_lonlat)
from hackney.operators.spatial import points_in_shapes
from hackney.plans import geography


def test_parse_point_edge_cases(spark):
    texts = ["POINT (1.5 -2)", "POINT EMPTY", None, "POINT ( )", "3 4", "POINT(-74.1 40.7)",
             "POINT ( 10   20 )", "POINT (5)"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.x, r.y) for r in df.select(parse_point("t").alias("p")).select("p.x", "p.y").collect()]
    assert got == [(1.5, -2.0), (None, None), (None, None), (None, None), (None, None),
                   (-74.1, 40.7), (10.0, 20.0), (None, None)]


def test_projection_round_trip_and_origin(spark):
    df = spark.createDataFrame([(-74.0, 40 + 10 / 60), (-73.98566, 40.74844)], "lon double, lat double")
    p = lonlat_to_stateplane_ft(F.col("lon"), F.col("lat"))
    rows = df.select(p.alias("p")).select("p.x", "p.y").collect()
    assert math.isclose(rows[0].x, 984250.0, abs_tol=1e-6) and abs(rows[0].y) < 1e-6
    # A published state-plane position of a Manhattan landmark, to within a few feet.
    assert abs(rows[1].x - 988223) < 5 and abs(rows[1].y - 211954) < 5
    back = df.select(p.alias("p")).select(*[F.degrees(c).alias(n) for c, n in
                                            zip(stateplane_ft_to_lonlat(F.col("p.x"), F.col("p.y")), ("lon", "lat"))])
    for (lon, lat), r in zip([(-74.0, 40 + 10 / 60), (-73.98566, 40.74844)], back.collect()):
        assert abs(r.lon - lon) < 1e-9 and abs(r.lat - lat) < 1e-9


SQUARE_WITH_HOLE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))"
TWO_PARTS = "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 10, 14 10, 14 14, 10 14, 10 10)))"


def test_contains_respects_holes_and_parts(spark):
    pts = [(1.0, 1.0), (3.0, 3.0), (9.0, 9.0), (11.0, 11.0), (20.0, 1.0), (1.0, 12.0)]
    df = spark.createDataFrame([(SQUARE_WITH_HOLE, TWO_PARTS, x, y) for x, y in pts],
                               "a string, b string, x double, y double")
    rows = df.select(shape_contains(parse_shape("a"), F.col("x"), F.col("y")).alias("in_a"),
                     shape_contains(parse_shape("b"), F.col("x"), F.col("y")).alias("in_b")).collect()
    assert [r.in_a for r in rows] == [True, False, True, False, False, False]
    assert [r.in_b for r in rows] == [True, False, False, True, False, False]


def test_centroid_with_hole_and_parts(spark):
    df = spark.createDataFrame([(SQUARE_WITH_HOLE, TWO_PARTS)], "a string, b string")
    r = df.select(shape_centroid(parse_shape("a")).alias("ca"), shape_centroid(parse_shape("b")).alias("cb")).first()
    # Square area 100 at (5, 5) minus hole area 4 at (3, 3).
    assert math.isclose(r.ca.x, (100 * 5 - 4 * 3) / 96) and math.isclose(r.ca.y, (100 * 5 - 4 * 3) / 96)
    # Parts of area 4 at (1, 1) and 16 at (12, 12).
    assert math.isclose(r.cb.x, (4 * 1 + 16 * 12) / 20) and math.isclose(r.cb.y, (4 * 1 + 16 * 12) / 20)


def _rings(wkt):
    polys = []
    for poly in re.split(r"\)\s*\)\s*,\s*\(\s*\(", wkt):
        rings = [g for g in re.findall(r"[^()]+", poly) if re.search(r"[0-9]", g)]
        polys.append([[tuple(map(float, p.split())) for p in r.split(",")] for r in rings])
    return polys


def _inside(ring, x, y):
    hit = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y) and x < ax + (bx - ax) * (y - ay) / (by - ay):
            hit = not hit
    return hit


def _edge_distance(polys, x, y):
    best = float("inf")
    for poly in polys:
        for ring in poly:
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                dx, dy = bx - ax, by - ay
                t = max(0.0, min(1.0, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy or 1)))
                best = min(best, math.hypot(x - ax - t * dx, y - ay - t * dy))
    return best



def test_amenity_matches_equal_brute_force(spark, small):
    got = {(r.amenity_id, r.OBJECTID) for r in geography.amenities_in_zones(spark, small).collect()}
    shapes = []
    for r in pq.read_table(f"{small}/zone_shapes.parquet").to_pylist():
        polys = _rings(r["geometry"])
        xs = [x for poly in polys for x, _ in poly[0]]
        ys = [y for poly in polys for _, y in poly[0]]
        shapes.append((r["OBJECTID"], polys, min(xs) - 1, max(xs) + 1, min(ys) - 1, max(ys) + 1))
    pts = geography.reproject_amenities(spark, small).collect()
    expected, fuzzy = set(), set()
    for p in pts:
        for oid, polys, x0, x1, y0, y1 in shapes:
            if not (x0 <= p.x_ft <= x1 and y0 <= p.y_ft <= y1):
                continue
            inside = any(_inside(poly[0], p.x_ft, p.y_ft) and not any(_inside(h, p.x_ft, p.y_ft) for h in poly[1:])
                         for poly in polys)
            near = _edge_distance(polys, p.x_ft, p.y_ft) <= 1.0
            if near:
                fuzzy.add((p.amenity_id, oid))
            elif inside:
                expected.add((p.amenity_id, oid))
    assert expected <= got
    assert got - expected <= fuzzy


def test_points_in_shapes_uses_grid_cells(spark):
    shapes = spark.createDataFrame([(1, SQUARE_WITH_HOLE), (2, TWO_PARTS)], "id int, wkt string") \
        .withColumn("shape", parse_shape("wkt"))
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 3.0), (3, 12.0, 12.0), (4, None, 1.0)],
                                "pid int, x double, y double")
    got = sorted((r.pid, r.id) for r in points_in_shapes(pts, shapes, "id", cell_size=3.0).collect())
    assert got == [(1, 1), (1, 2), (3, 2)]


def test_zone_centroids_equal_numpy_shoelace(spark, small):
    from hackney.functions.geo import map_shape, stateplane_ft_to_web_mercator
    merc = (spark.read.parquet(f"{small}/zone_shapes.parquet")
            .select("OBJECTID", map_shape(parse_shape("geometry"), stateplane_ft_to_web_mercator).alias("s")))
    shapes = {r.OBJECTID: r.s for r in merc.collect()}
    got = {r.OBJECTID: (r.centroid_x, r.centroid_y) for r in geography.zone_centroids(spark, small).collect()}
    for oid, shape in shapes.items():
        area = mx = my = 0.0
        for poly in shape:
            for i, ring in enumerate(poly):
                xs = [p.x for p in ring]
                ys = [p.y for p in ring]
                a = sum(xs[k] * ys[k + 1] - xs[k + 1] * ys[k] for k in range(len(xs) - 1)) / 2
                cx = sum((xs[k] + xs[k + 1]) * (xs[k] * ys[k + 1] - xs[k + 1] * ys[k]) for k in range(len(xs) - 1)) / 6
                cy = sum((ys[k] + ys[k + 1]) * (xs[k] * ys[k + 1] - xs[k + 1] * ys[k]) for k in range(len(xs) - 1)) / 6
                sign = (1 if i == 0 else -1) * (1 if a > 0 else -1)
                area += sign * a
                mx += sign * cx
                my += sign * cy
        assert abs(got[oid][0] - mx / area) < 1.0 and abs(got[oid][1] - my / area) < 1.0
