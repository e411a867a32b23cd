"""Geometry as column expressions: WKT parsing, projections, polygon math.

Points are ``struct<x: double, y: double>``.  A polygon is an array of rings
(the first is the outer ring, the rest are holes) and a shape is an array
of polygons, so POLYGON and MULTIPOLYGON share one type:
``array<array<array<struct<x, y>>>>``.  Everything is built from Spark's
string and higher-order functions, so it runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid (used by NAD83).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
GRS80_E2 = (2 - 1 / GRS80_INV_F) / GRS80_INV_F
GRS80_E = math.sqrt(GRS80_E2)

# One US survey foot in metres.
US_FOOT_M = 1200.0 / 3937.0

# EPSG:2263, NAD83 / New York Long Island (ftUS), Lambert conformal conic
# with two standard parallels: parallels 41°02' N and 40°40' N, false origin
# 40°10' N 74° W, false easting 300,000 m, false northing 0.
LCC_PARALLEL_1 = 41 + 2 / 60
LCC_PARALLEL_2 = 40 + 40 / 60
LCC_ORIGIN_LAT = 40 + 10 / 60
LCC_ORIGIN_LON = -74.0
LCC_FALSE_EASTING_M = 300000.0
LCC_FALSE_NORTHING_M = 0.0

# Web Mercator sphere radius (EPSG:3857).
WEB_MERCATOR_R = 6378137.0


def _m(phi: float) -> float:
    return math.cos(phi) / math.sqrt(1 - GRS80_E2 * math.sin(phi) ** 2)


def _t(phi: float) -> float:
    es = GRS80_E * math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (GRS80_E / 2)


_P1, _P2, _P0 = (math.radians(v) for v in (LCC_PARALLEL_1, LCC_PARALLEL_2, LCC_ORIGIN_LAT))
LCC_N = (math.log(_m(_P1)) - math.log(_m(_P2))) / (math.log(_t(_P1)) - math.log(_t(_P2)))
LCC_F = _m(_P1) / (LCC_N * _t(_P1) ** LCC_N)
LCC_R0 = GRS80_A * LCC_F * _t(_P0) ** LCC_N


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_point(wkt: Column | str) -> Column:
    """First two numbers inside the first round brackets, as a point.

    NULL when the text is NULL, has no brackets, has fewer than two numbers
    inside them (``POINT EMPTY``, ``POINT ( )``), or a number does not parse.
    """
    inner = F.regexp_extract(_col(wkt), r"\(([^()]*)\)", 1)
    parts = F.split(F.trim(inner), r"\s+")
    x = F.try_element_at(parts, F.lit(1)).try_cast("double")
    y = F.try_element_at(parts, F.lit(2)).try_cast("double")
    ok = x.isNotNull() & y.isNotNull()
    return F.when(ok, F.struct(x.alias("x"), y.alias("y")))


def lonlat_to_stateplane_ft(lon: Column, lat: Column) -> Column:
    """Longitude/latitude (degrees, NAD83) to EPSG:2263 x/y in US survey feet."""
    phi = F.radians(lat)
    es = F.lit(GRS80_E) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(GRS80_E / 2))
    r = F.lit(GRS80_A * LCC_F) * F.pow(t, F.lit(LCC_N))
    theta = F.lit(LCC_N) * F.radians(lon - F.lit(LCC_ORIGIN_LON))
    east = F.lit(LCC_FALSE_EASTING_M) + r * F.sin(theta)
    north = F.lit(LCC_FALSE_NORTHING_M + LCC_R0) - r * F.cos(theta)
    return F.struct((east / US_FOOT_M).alias("x"), (north / US_FOOT_M).alias("y"))


# Series coefficients turning conformal latitude back into geodetic latitude.
_E4, _E6, _E8 = GRS80_E2 ** 2, GRS80_E2 ** 3, GRS80_E2 ** 4
_CHI_2 = GRS80_E2 / 2 + 5 * _E4 / 24 + _E6 / 12 + 13 * _E8 / 360
_CHI_4 = 7 * _E4 / 48 + 29 * _E6 / 240 + 811 * _E8 / 11520
_CHI_6 = 7 * _E6 / 120 + 81 * _E8 / 1120
_CHI_8 = 4279 * _E8 / 161280


def stateplane_ft_to_lonlat(x_ft: Column, y_ft: Column) -> tuple[Column, Column]:
    """EPSG:2263 feet back to (longitude, latitude) in radians, closed form."""
    dx = x_ft * US_FOOT_M - F.lit(LCC_FALSE_EASTING_M)
    dy = F.lit(LCC_R0) - (y_ft * US_FOOT_M - F.lit(LCC_FALSE_NORTHING_M))
    r = F.sqrt(dx * dx + dy * dy)
    t = F.pow(r / F.lit(GRS80_A * LCC_F), F.lit(1 / LCC_N))
    theta = F.atan2(dx, dy)
    lon = theta / F.lit(LCC_N) + F.lit(math.radians(LCC_ORIGIN_LON))
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    lat = (chi + F.lit(_CHI_2) * F.sin(2 * chi) + F.lit(_CHI_4) * F.sin(4 * chi)
           + F.lit(_CHI_6) * F.sin(6 * chi) + F.lit(_CHI_8) * F.sin(8 * chi))
    return lon, lat


def stateplane_ft_to_web_mercator(p: Column) -> Column:
    """An EPSG:2263 point (feet) to EPSG:3857 (metres)."""
    lon, lat = stateplane_ft_to_lonlat(p["x"], p["y"])
    x = F.lit(WEB_MERCATOR_R) * lon
    y = F.lit(WEB_MERCATOR_R) * F.log(F.tan(F.lit(math.pi / 4) + lat / 2))
    return F.struct(x.alias("x"), y.alias("y"))


def parse_shape(wkt: Column | str) -> Column:
    """WKT POLYGON or MULTIPOLYGON to an array of polygons of rings of points.

    Polygons are separated by ``)), ((``; inside one, each bracket group
    holding numbers is a ring, the first being the outer ring.
    """
    polys = F.split(_col(wkt), r"\)\s*\)\s*,\s*\(\s*\(")

    def ring_points(ring: Column) -> Column:
        pts = F.split(F.trim(ring), r"\s*,\s*")
        return F.transform(pts, lambda p: F.struct(
            F.split(F.trim(p), r"\s+")[0].try_cast("double").alias("x"),
            F.split(F.trim(p), r"\s+")[1].try_cast("double").alias("y")))

    def rings(poly: Column) -> Column:
        groups = F.filter(F.regexp_extract_all(poly, F.lit(r"([^()]+)"), 1),
                          lambda g: g.rlike(r"[0-9]"))
        return F.transform(groups, ring_points)

    return F.transform(polys, rings)


def map_shape(shape: Column, fn) -> Column:
    """Apply a point function to every vertex of a shape."""
    return F.transform(shape, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, fn)))


def _edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring as ``struct<a, b>``."""
    n = F.size(ring)
    return F.arrays_zip(F.slice(ring, 1, n - 1).alias("a"), F.slice(ring, 2, n - 1).alias("b"))


def ring_contains(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test: the point is inside the closed ring."""
    def crosses(e: Column) -> Column:
        a, b = e["a"], e["b"]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = a["x"] + (b["x"] - a["x"]) * F.try_divide(py - a["y"], b["y"] - a["y"])
        return straddles & (px < x_at)

    hits = F.size(F.filter(_edges(ring), crosses))
    return (hits % 2) == 1


def shape_contains(shape: Column, px: Column, py: Column) -> Column:
    """Inside a shape: inside some polygon's outer ring and inside none of its holes."""
    def poly_contains(poly: Column) -> Column:
        holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(1)))
        in_hole = F.when(F.size(poly) > 1, F.exists(holes, lambda h: ring_contains(h, px, py))) \
                   .otherwise(F.lit(False))
        return ring_contains(poly[0], px, py) & ~in_hole

    return F.exists(shape, poly_contains)


def shape_bbox(shape: Column) -> Column:
    """Bounding box ``struct<min_x, min_y, max_x, max_y>`` of a shape's outer rings."""
    outer = F.flatten(F.transform(shape, lambda poly: poly[0]))
    xs = F.transform(outer, lambda p: p["x"])
    ys = F.transform(outer, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))


def _ring_moments(ring: Column) -> Column:
    """Shoelace sums of a ring: struct<a2 (twice signed area), cx6, cy6>."""
    def term(e: Column) -> Column:
        a, b = e["a"], e["b"]
        cross = a["x"] * b["y"] - b["x"] * a["y"]
        return F.struct(cross.alias("a2"), ((a["x"] + b["x"]) * cross).alias("cx6"),
                        ((a["y"] + b["y"]) * cross).alias("cy6"))

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
    return F.aggregate(F.transform(_edges(ring), term), zero,
                       lambda acc, t: F.struct((acc["a2"] + t["a2"]).alias("a2"),
                                               (acc["cx6"] + t["cx6"]).alias("cx6"),
                                               (acc["cy6"] + t["cy6"]).alias("cy6")))


def shape_centroid(shape: Column) -> Column:
    """Area-weighted centroid of a shape; holes subtract, parts add by area.

    Each ring's sums are normalised to a positive orientation, then outer
    rings add and holes subtract, whatever the vertex order in the text.
    """
    def ring_signed(ring: Column, sign: float) -> Column:
        m = _ring_moments(ring)
        flip = F.when(m["a2"] < 0, F.lit(-sign)).otherwise(F.lit(sign))
        return F.struct((m["a2"] * flip).alias("a2"), (m["cx6"] * flip).alias("cx6"),
                        (m["cy6"] * flip).alias("cy6"))

    parts = F.flatten(F.transform(shape, lambda poly: F.transform(
        poly, lambda ring, i: F.when(i == 0, ring_signed(ring, 1.0)).otherwise(ring_signed(ring, -1.0)))))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))
    tot = F.aggregate(parts, zero, lambda acc, t: F.struct(
        (acc["a2"] + t["a2"]).alias("a2"), (acc["cx6"] + t["cx6"]).alias("cx6"),
        (acc["cy6"] + t["cy6"]).alias("cy6")))
    return F.struct((tot["cx6"] / (3 * tot["a2"])).alias("x"), (tot["cy6"] / (3 * tot["a2"])).alias("y"))
