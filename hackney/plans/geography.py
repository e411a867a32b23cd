"""Geography jobs: amenity points, zone outlines and zone features.

Amenity points arrive as WKT in two coordinate systems (schools in the zone
layer's state-plane feet, the other layers as longitude/latitude); they are
brought into the zone layer's system and matched to zone outlines with the
grid-cell point-in-polygon join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from hackney.functions.geo import (lonlat_to_stateplane_ft, map_shape, parse_point, parse_shape,
                                   shape_centroid, stateplane_ft_to_web_mercator)
from hackney.operators.nearest import nearest_points
from hackney.operators.spatial import points_in_shapes
from hackney.plans.cleaning import unified_trips
from hackney.session import new_output_dir, shared_dir
from hackney.sources.dimensions import read_amenities, read_zone_shapes
from hackney.sources.files import read_csv, write_csv

# Layers whose points are already in the zone layer's projected feet.
PROJECTED_LAYERS = ("school",)

# Amenity layers and the zone feature column each one is counted in.
FEATURE_LAYERS = (("school", "number_of_schools"), ("poi", "number_of_pois"),
                  ("university", "number_of_universities"))

ZONE_FEATURES_SCHEMA = StructType([
    StructField("LocationID", IntegerType(), True), StructField("zone", StringType(), True),
    StructField("borough", StringType(), True),
    *[StructField(c, LongType(), True) for _, c in FEATURE_LAYERS]])


def amenity_points(amenities: DataFrame) -> DataFrame:
    """amenity_id, layer and the two numbers of the WKT point, NULL when unreadable."""
    p = parse_point("the_geom")
    return amenities.select("amenity_id", "layer", p["x"].alias("x"), p["y"].alias("y"))


def parse_amenity_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each amenity's WKT point as two coordinates, NULL when the text cannot be read."""
    return amenity_points(read_amenities(spark, tables_dir))


def reprojected_points(amenities: DataFrame) -> DataFrame:
    """Readable amenity points in the zone layer's coordinates (US survey feet)."""
    pts = amenity_points(amenities).where(F.col("x").isNotNull())
    proj = lonlat_to_stateplane_ft(F.col("x"), F.col("y"))
    keep = F.col("layer").isin(*PROJECTED_LAYERS)
    return pts.select("amenity_id", "layer",
                      F.when(keep, F.col("x")).otherwise(proj["x"]).alias("x_ft"),
                      F.when(keep, F.col("y")).otherwise(proj["y"]).alias("y_ft"))


def reproject_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readable amenity points in EPSG:2263 feet; schools are copied unchanged."""
    return reprojected_points(read_amenities(spark, tables_dir))


def zone_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone outline rows with their parsed shape."""
    return read_zone_shapes(spark, tables_dir).withColumn("shape", parse_shape("geometry"))


def amenity_zone_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (amenity row, zone outline row) pair where the outline contains the point."""
    pts = reprojected_points(read_amenities(spark, tables_dir))
    zones = zone_outlines(spark, tables_dir).select("OBJECTID", "LocationID", "shape")
    return points_in_shapes(pts, zones, "OBJECTID", x="x_ft", y="y_ft")


def amenities_in_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity points matched to the zone outlines that strictly contain them."""
    return amenity_zone_matches(spark, tables_dir).select("amenity_id", "layer", "OBJECTID",
                                                          "LocationID")


def zone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per zone outline with its school, poi and university counts.

    Counts are per LocationID (any outline of that id), so an id with two
    outlines shows the same counts on both rows; zones without matches get 0.
    """
    matches = amenity_zone_matches(spark, tables_dir)
    counts = matches.groupBy("LocationID").agg(
        *[F.count_if(F.col("layer") == layer).alias(col) for layer, col in FEATURE_LAYERS])
    outlines = read_zone_shapes(spark, tables_dir).select("OBJECTID", "LocationID", "zone", "borough")
    out = outlines.join(F.broadcast(counts), "LocationID", "left")
    return out.select("LocationID", "zone", "borough",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for _, c in FEATURE_LAYERS])


def build_zone_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count amenities per zone and write the zone feature table as one headed CSV file."""
    path = out_dir or new_output_dir(spark, "zone_features")
    write_csv(zone_features(spark, tables_dir), path, single_file=True)
    return read_csv(spark, path, ZONE_FEATURES_SCHEMA)


def zone_names_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone name and borough per LocationID, from its outline with the lowest OBJECTID."""
    outlines = read_zone_shapes(spark, tables_dir)
    names = outlines.groupBy("LocationID").agg(
        F.min_by(F.struct("zone", "borough"), F.col("OBJECTID")).alias("n"))
    return names.select("LocationID", F.col("n.zone").alias("zone"), F.col("n.borough").alias("borough"))


def features_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone features with one row per LocationID (the lowest OBJECTID's name)."""
    feats = zone_features(spark, tables_dir)
    names = zone_names_by_location(spark, tables_dir)
    counts = feats.groupBy("LocationID").agg(*[F.max(c).alias(c) for _, c in FEATURE_LAYERS])
    return names.join(F.broadcast(counts), "LocationID").select("LocationID", "zone", "borough",
                                                   *[c for _, c in FEATURE_LAYERS])


def zone_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area centroid of every zone outline in Web Mercator metres."""
    shapes = zone_outlines(spark, tables_dir)
    merc = map_shape(F.col("shape"), stateplane_ft_to_web_mercator)
    c = shape_centroid(merc)
    return shapes.select("OBJECTID", "LocationID", c["x"].alias("centroid_x"),
                         c["y"].alias("centroid_y"))


def nearest_amenities_by_zone(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` amenities of each layer nearest to the area centroid of every zone outline, in feet, inside the zone or not."""
    shared_dir(spark)
    centre = shape_centroid("shape")
    zones = zone_outlines(spark, tables_dir).select("OBJECTID", "LocationID", centre["x"].alias("x"), centre["y"].alias("y"))
    points = reprojected_points(read_amenities(spark, tables_dir)).select("layer", "amenity_id", F.col("x_ft").alias("x"), F.col("y_ft").alias("y"))
    found = nearest_points(zones, points, "OBJECTID", "layer", [layer for layer, _ in FEATURE_LAYERS], "amenity_id", k)
    return (found.join(zones.select("OBJECTID", "LocationID"), "OBJECTID")
            .select("OBJECTID", "LocationID", "layer", "rank", "amenity_id", F.col("distance").alias("distance_ft")))


def zone_demand_vs_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone with an outline: cleaned pickups of all services next to amenity counts."""
    pickups = (unified_trips(spark, tables_dir).where(F.col("pu_location_id").isNotNull())
               .groupBy(F.col("pu_location_id").alias("LocationID"))
               .agg(F.count(F.lit(1)).alias("pickups")))
    feats = F.broadcast(features_by_location(spark, tables_dir))
    amenity_total = sum((F.col(c) for _, c in FEATURE_LAYERS), F.lit(0))
    out = feats.join(pickups, "LocationID", "left").withColumn(
        "pickups", F.coalesce(F.col("pickups"), F.lit(0)).cast("long"))
    return out.select("LocationID", "zone", "borough", "pickups",
                      *[c for _, c in FEATURE_LAYERS],
                      F.when(amenity_total > 0, F.col("pickups") / amenity_total)
                      .alias("pickups_per_amenity")).orderBy("LocationID")


# SQL statement of the amenity point parsing, for checks.
PARSE_AMENITY_POINTS_SQL = """
SELECT amenity_id, layer,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y
FROM (SELECT amenity_id, layer, TRY_CAST(parts[1] AS DOUBLE) AS x, TRY_CAST(parts[2] AS DOUBLE) AS y
      FROM (SELECT amenity_id, layer,
                   string_split_regex(trim(regexp_extract(the_geom, '\\(([^()]*)\\)', 1)), '\\s+') AS parts
            FROM amenities))"""
