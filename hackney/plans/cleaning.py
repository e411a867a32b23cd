"""Cleaning jobs and the unified trip table.

Each service's cleaning job drops rows outside the collection period and
rows that break any cleaning rule (see ``hackney.operators.quality``).
``unified_trips`` puts the four cleaned services into shared column names;
most demand analytics start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hackney.functions.numeric import safe_ratio
from hackney.operators.quality import clean, keep_flag
from hackney.plans.ingest import with_year_schema
from hackney.session import new_output_dir
from hackney.sources.files import read_back, write_partitioned
from hackney.sources.trips import (DOUBLE, FHV, GREEN, HVFHV, INT, SERVICES, STRING, TS,
                                   YELLOW, Service, read_service, schema)

UNIFIED_SCHEMA = schema(
    ("service", STRING), ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("pu_location_id", INT), ("do_location_id", INT), ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE), ("tip_amount", DOUBLE), ("passenger_count", DOUBLE),
    ("total_amount", DOUBLE), ("year", INT))


def cleaned(spark: SparkSession, tables_dir: str, service: Service,
            tables: tuple[str, ...] | None = None) -> DataFrame:
    """Cleaned typed rows of one service, with ``year``."""
    return clean(read_service(spark, tables_dir, service, tables), service)


def to_canonical(df: DataFrame, service: Service) -> DataFrame:
    """Rename a service's columns to the shared names; missing ones are NULL."""
    def pick(col: str | None, name: str, dtype: str) -> str:
        return f"CAST({'`' + col + '`' if col else 'NULL'} AS {dtype}) AS {name}"

    return df.selectExpr(
        f"'{service.name}' AS service",
        pick(service.pickup, "pickup_datetime", "timestamp_ntz"),
        pick(service.dropoff, "dropoff_datetime", "timestamp_ntz"),
        pick(service.pu, "pu_location_id", "int"),
        pick(service.do, "do_location_id", "int"),
        pick(service.distance, "trip_distance", "double"),
        pick(service.fare, "fare_amount", "double"),
        pick(service.tip, "tip_amount", "double"),
        pick(service.passengers, "passenger_count", "double"),
        pick(service.total, "total_amount", "double"),
        "CAST(year AS int) AS year")


def unified_trips(spark: SparkSession, tables_dir: str,
                  services: tuple[Service, ...] = SERVICES) -> DataFrame:
    """Cleaned rows of the given services in shared column names (lazy plan).

    Column pruning reaches every service scan, so a query that needs only
    pickup time and zone reads only those columns of the raw files.
    """
    frames = [to_canonical(cleaned(spark, tables_dir, s), s) for s in services]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _clean_job(spark: SparkSession, tables_dir: str, service: Service, keep: StructType,
               out_dir: str | None) -> DataFrame:
    out_schema = with_year_schema(keep)
    df = cleaned(spark, tables_dir, service).select(*out_schema.fieldNames())
    path = out_dir or new_output_dir(spark, f"clean_{service.name}")
    write_partitioned(df, path, ("year",))
    return read_back(spark, path, out_schema)


def clean_yellow_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yellow rows of 2012-2024 that break no taxi rule, written by year."""
    return _clean_job(spark, tables_dir, YELLOW, YELLOW.typed, out_dir)


def clean_green_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Green rows of 2014-2024 that break no taxi rule, written by year."""
    return _clean_job(spark, tables_dir, GREEN, GREEN.typed, out_dir)


def clean_fhv_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For-hire rows of 2015-2024 whose pickup is before drop-off (or drop-off unknown)."""
    return _clean_job(spark, tables_dir, FHV, FHV.typed, out_dir)


def clean_hvfhv_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """High-volume rows of 2019-2024 that break none of the seven rules, with trip_time."""
    return _clean_job(spark, tables_dir, HVFHV, HVFHV.typed, out_dir)


def unify_trip_services(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All four cleaned services in shared names, written partitioned by service and year."""
    path = out_dir or new_output_dir(spark, "unified_trips")
    write_partitioned(unified_trips(spark, tables_dir), path, ("service", "year"))
    return read_back(spark, path, UNIFIED_SCHEMA)


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and pickup year: rows read, kept and dropped by cleaning.

    One pass per service: the keep flag is evaluated on every raw row and
    counted next to the row total, so years outside the period show up
    with ``kept_rows = 0``.
    """
    frames = []
    for s in SERVICES:
        raw = read_service(spark, tables_dir, s)
        frames.append(raw.groupBy("year").agg(
            F.count(F.lit(1)).alias("read_rows"),
            F.count_if(keep_flag(s)).alias("kept_rows"))
            .select(F.lit(s.name).alias("service"), "year", "read_rows", "kept_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "service", F.col("year").cast("int").alias("year"), "read_rows", "kept_rows",
        (F.col("read_rows") - F.col("kept_rows")).alias("dropped_rows"),
        safe_ratio(F.col("kept_rows"), F.col("read_rows")).alias("kept_share"))


# SQL statement of the typed, NaN-free service tables and the cleaned,
# unified trips, used to check the Spark plans against an independent engine.
_YELLOW_KEEP_SQL = """(year BETWEEN 2012 AND 2024 OR year IS NULL)
    AND NOT (coalesce(tpep_pickup_datetime = tpep_dropoff_datetime, false)
          OR coalesce(tpep_pickup_datetime > tpep_dropoff_datetime, false)
          OR coalesce(trip_distance <= 0, false) OR coalesce(trip_distance > 100, false)
          OR coalesce(passenger_count = 0, false) OR coalesce(passenger_count >= 10, false)
          OR coalesce(fare_amount <= 0, false) OR coalesce(fare_amount > 350, false))"""

TYPED_TRIPS_SQL = """
WITH
yellow_recent_typed AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE CAST(passenger_count AS DOUBLE) END AS passenger_count,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
         CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(payment_type AS BIGINT) AS payment_type,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
         CASE WHEN isnan(airport_fee) THEN NULL ELSE CAST(airport_fee AS DOUBLE) END AS airport_fee,
         CAST(year(tpep_pickup_datetime) AS INTEGER) AS year
  FROM yellow_trips
),
yellow_legacy_typed AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END,
         CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER), CAST(payment_type AS BIGINT),
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END,
         CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END,
         CAST(airport_fee AS DOUBLE), CAST(year(tpep_pickup_datetime) AS INTEGER)
  FROM yellow_trips_legacy
),
yellow_typed AS (SELECT * FROM yellow_recent_typed UNION ALL SELECT * FROM yellow_legacy_typed),
green_typed AS (
  SELECT lpep_pickup_datetime, lpep_dropoff_datetime, CAST(PULocationID AS INTEGER) AS PULocationID,
         CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
         CAST(payment_type AS BIGINT) AS payment_type,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
         CAST(trip_type AS BIGINT) AS trip_type, CAST(year(lpep_pickup_datetime) AS INTEGER) AS year
  FROM green_trips
),
fhv_typed AS (
  SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, CAST(PUlocationID AS INTEGER) AS PUlocationID,
         CAST(DOlocationID AS INTEGER) AS DOlocationID, CAST(SR_Flag AS BIGINT) AS SR_Flag,
         CAST(year(pickup_datetime) AS INTEGER) AS year
  FROM fhv_trips
),
hvfhv_typed AS (
  SELECT hvfhs_license_num, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
         CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CASE WHEN isnan(trip_miles) THEN NULL ELSE trip_miles END AS trip_miles,
         CAST(trip_time AS BIGINT) AS trip_time,
         CASE WHEN isnan(tolls) THEN NULL ELSE tolls END AS tolls,
         CASE WHEN isnan(bcf) THEN NULL ELSE bcf END AS bcf,
         CASE WHEN isnan(sales_tax) THEN NULL ELSE sales_tax END AS sales_tax,
         CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
         CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS airport_fee,
         CASE WHEN isnan(base_passenger_fare) THEN NULL ELSE base_passenger_fare END AS base_passenger_fare,
         CASE WHEN isnan(tips) THEN NULL ELSE tips END AS tips,
         CAST(year(pickup_datetime) AS INTEGER) AS year
  FROM hvfhv_trips
),
yellow_clean AS (SELECT * FROM yellow_typed WHERE """ + _YELLOW_KEEP_SQL + """),
yellow_recent_clean AS (SELECT * FROM yellow_recent_typed WHERE """ + _YELLOW_KEEP_SQL + """),
green_clean AS (
  SELECT * FROM green_typed
  WHERE (year BETWEEN 2014 AND 2024 OR year IS NULL)
    AND NOT (coalesce(lpep_pickup_datetime = lpep_dropoff_datetime, false)
          OR coalesce(lpep_pickup_datetime > lpep_dropoff_datetime, false)
          OR coalesce(trip_distance <= 0, false) OR coalesce(trip_distance > 100, false)
          OR coalesce(passenger_count = 0, false) OR coalesce(passenger_count >= 10, false)
          OR coalesce(fare_amount <= 0, false) OR coalesce(fare_amount > 350, false))
),
fhv_clean AS (
  SELECT * FROM fhv_typed
  WHERE (year BETWEEN 2015 AND 2024 OR year IS NULL)
    AND NOT (coalesce(pickup_datetime = dropOff_datetime, false)
          OR coalesce(pickup_datetime > dropOff_datetime, false))
),
hvfhv_clean AS (
  SELECT * FROM hvfhv_typed
  WHERE (year BETWEEN 2019 AND 2024 OR year IS NULL)
    AND NOT (coalesce(pickup_datetime = dropoff_datetime, false)
          OR coalesce(pickup_datetime > dropoff_datetime, false)
          OR coalesce(trip_miles <= 0, false) OR coalesce(trip_miles > 100, false)
          OR coalesce(trip_time <= 0, false)
          OR coalesce(base_passenger_fare <= 0, false) OR coalesce(base_passenger_fare > 350, false))
),
unified AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, trip_distance, fare_amount,
         tip_amount, passenger_count, total_amount, year
  FROM yellow_clean
  UNION ALL
  SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         fare_amount, CAST(NULL AS DOUBLE), passenger_count, total_amount, year
  FROM green_clean
  UNION ALL
  SELECT 'fhv', pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, CAST(NULL AS DOUBLE),
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), year
  FROM fhv_clean
  UNION ALL
  SELECT 'hvfhv', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles,
         base_passenger_fare, tips, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), year
  FROM hvfhv_clean
)
"""

CLEAN_YELLOW_TRIPS_SQL = TYPED_TRIPS_SQL + "SELECT * FROM yellow_clean"
CLEAN_GREEN_TRIPS_SQL = TYPED_TRIPS_SQL + "SELECT * FROM green_clean"
CLEAN_FHV_TRIPS_SQL = TYPED_TRIPS_SQL + "SELECT * FROM fhv_clean"
CLEAN_HVFHV_TRIPS_SQL = TYPED_TRIPS_SQL + """
SELECT hvfhs_license_num, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
       PULocationID, DOLocationID, trip_miles, trip_time, tolls, bcf, sales_tax, congestion_surcharge,
       airport_fee, base_passenger_fare, tips, year
FROM hvfhv_clean"""
PARTITION_YELLOW_SQL = TYPED_TRIPS_SQL + "SELECT * FROM yellow_typed"
PARTITION_GREEN_SQL = TYPED_TRIPS_SQL + "SELECT * FROM green_typed"
PARTITION_FHV_SQL = TYPED_TRIPS_SQL + "SELECT * FROM fhv_typed"
PARTITION_HVFHV_SQL = TYPED_TRIPS_SQL + """
SELECT hvfhs_license_num, request_datetime, on_scene_datetime, pickup_datetime, dropoff_datetime,
       PULocationID, DOLocationID, trip_miles, tolls, bcf, sales_tax, congestion_surcharge,
       airport_fee, base_passenger_fare, tips, year
FROM hvfhv_typed"""
UNIFIED_TRIPS_SQL = TYPED_TRIPS_SQL + "SELECT * FROM unified"

CLEANING_SUMMARY_SQL = TYPED_TRIPS_SQL + """,
read_counts AS (
  SELECT 'yellow' AS service, year, count(*) AS read_rows FROM yellow_typed GROUP BY year
  UNION ALL SELECT 'green', year, count(*) FROM green_typed GROUP BY year
  UNION ALL SELECT 'fhv', year, count(*) FROM fhv_typed GROUP BY year
  UNION ALL SELECT 'hvfhv', year, count(*) FROM hvfhv_typed GROUP BY year
),
kept_counts AS (SELECT service, year, count(*) AS kept_rows FROM unified GROUP BY service, year)
SELECT r.service, r.year, r.read_rows, coalesce(k.kept_rows, 0) AS kept_rows,
       r.read_rows - coalesce(k.kept_rows, 0) AS dropped_rows,
       coalesce(k.kept_rows, 0) / r.read_rows AS kept_share
FROM read_counts r LEFT JOIN kept_counts k
  ON r.service = k.service AND r.year IS NOT DISTINCT FROM k.year
"""
