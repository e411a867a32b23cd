"""Readers for the dimension tables: zones, zone outlines, amenities, weather."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.numeric import nan_to_null
from hackney.sources.tables import read_table, table_path

WEATHER_MEASURES = ("temperature_2m", "rain", "snowfall", "snow_depth", "wind_speed_10m",
                    "wind_gusts_10m")


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone (265 rows)."""
    return read_table(spark, tables_dir, "taxi_zones").select(
        F.col("LocationID").cast("int").alias("LocationID"), "Borough", "Zone", "service_zone")


def read_zone_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone outlines as WKT in the projected layer (US survey feet)."""
    return read_table(spark, tables_dir, "zone_shapes").select(
        F.col("OBJECTID").cast("int").alias("OBJECTID"),
        F.col("LocationID").cast("int").alias("LocationID"), "zone", "borough", "geometry")


def read_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity points: schools, points of interest and universities as WKT."""
    return read_table(spark, tables_dir, "amenities").select(
        F.col("amenity_id").cast("long").alias("amenity_id"), "layer", "name", "the_geom")


def read_weather_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Hourly weather with its place from downloaded files, in the file or folder ``path``.

    A download begins with the names and the values of its place, such as
    latitude and longitude, and an empty line.  Then follows a table whose header
    names each measure with its unit, as in ``rain (mm)``.  Columns are found by
    name, and those that a file lacks are NULL.  A file holds the readings of one
    place, a few MB for ten years, and is one row until its lines are split.
    """
    fields = lambda line: F.split(line, ",")
    lines = F.split("value", "\r?\n")
    table = F.array_position(F.transform(lines, lambda line: line.startswith("time,")), True)
    files = spark.read.text(path, wholetext=True).select(lines.alias("lines"), table.cast("int").alias("header")).where("header > 0")
    files = files.select(
        F.map_from_arrays(fields(F.col("lines")[0]), fields(F.col("lines")[1])).alias("place"),
        F.transform(fields(F.get("lines", F.col("header") - 1)), lambda name: F.regexp_replace(name, r" *\(.*", "")).alias("names"),
        F.expr("slice(lines, header + 1, size(lines))").alias("readings"))
    # Exploded on its own, so that no reading carries the text of its whole file.
    readings = files.select("place", "names", F.explode("readings").alias("line")).where("trim(line) <> ''")
    value = lambda name: F.get(fields(F.col("line")), (F.array_position("names", name) - 1).cast("int"))
    return readings.select(
        *[F.col("place")[c].try_cast("double").alias(c) for c in ("latitude", "longitude")],
        value("time").try_cast("timestamp_ntz").alias("time"), *[value(m).try_cast("double").alias(m) for m in WEATHER_MEASURES])


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather in local clock time; NaN measures become NULL.

    Downloaded files below ``weather_hourly.csv`` take the place of a missing Parquet table.
    """
    try:
        df = read_table(spark, tables_dir, "weather_hourly")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        df = read_weather_downloads(spark, table_path(tables_dir, "weather_hourly", "csv"))
    return df.select(F.col("time").cast("timestamp_ntz").alias("time"),
                     *[nan_to_null(F.col(m).cast("double")).alias(m) for m in WEATHER_MEASURES])
