"""Enrichment: yellow trips with holiday flag, zone features and weather.

The trip table is the only large input.  Zone features (one row per zone),
the holiday calendar (a dozen rows per year) and hourly weather (one row
per hour of the period) are all broadcast, so the enrichment is a single
map-side pass over the trips with no shuffle of the trip rows, and the row
count is kept because every dimension is unique on its join key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.time import round_to_hour
from hackney.operators.scans import carry_forward
from hackney.plans.cleaning import TYPED_TRIPS_SQL, unified_trips
from hackney.plans.geography import FEATURE_LAYERS, features_by_location, zone_names_by_location
from hackney.plans.weather import HOURLY_WEATHER_TABLE_SQL, calendar, hourly_weather_table
from hackney.session import new_output_dir
from hackney.sources.dimensions import WEATHER_MEASURES
from hackney.sources.files import read_back, read_csv, write_csv
from hackney.sources.trips import YELLOW_TYPED, read_yellow_recent

PICKUP = "tpep_pickup_datetime"
ZONE_COLUMNS = ("zone", "borough") + tuple(c for _, c in FEATURE_LAYERS)

# Target size of the compacted CSV files, and how much larger CSV text is
# than the Parquet staging copy it is written from.
CSV_TARGET_BYTES = 200 * 1024 * 1024
CSV_PER_PARQUET_BYTE = 4.0


def enrich(trips: DataFrame, feats: DataFrame, weather: DataFrame, holidays: DataFrame,
           keep_hour: bool = False, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add holiday flag, zone features of both ends and weather at the rounded pickup.

    ``feats`` must be unique on LocationID and ``weather`` on hour, which
    keeps one output row per trip.  The same broadcast zone table serves
    both ends, so it is built and shipped once.
    """
    keyed = trips.withColumn("pickup_hour", round_to_hour(PICKUP))
    cal = F.broadcast(holidays.select(F.col("holiday_date").alias("_holiday_date")))
    out = (keyed.join(cal, F.to_date("pickup_hour") == cal["_holiday_date"], "left")
           .withColumn("is_holiday", F.col("_holiday_date").isNotNull()))
    zones = F.broadcast(feats.select("LocationID", *ZONE_COLUMNS))
    pu, do = zones.alias("pu"), zones.alias("do")
    out = out.join(pu, F.col("PULocationID") == F.col("pu.LocationID"), "left")
    out = out.join(do, F.col("DOLocationID") == F.col("do.LocationID"), "left")
    # One row per hour of the calendar, under 1 MB a year.
    w = F.broadcast(weather.select(F.col("hour").alias("_hour"), *WEATHER_MEASURES))
    out = out.join(w, F.col("pickup_hour") == F.col("_hour"), "left")
    trip_cols = [F.col(c) for c in YELLOW_TYPED.fieldNames() if c not in drop]
    zone_cols = [F.col(f"{alias}.{c}").alias(f"{c}_{role}")
                 for alias, role in (("pu", "pickup"), ("do", "dropoff")) for c in ZONE_COLUMNS]
    return out.select(*trip_cols, *([F.col("pickup_hour")] if keep_hour else []), F.col("is_holiday"),
                      *zone_cols, *[F.col(m) for m in WEATHER_MEASURES])


def latest_weather(weather: DataFrame, first: str = "hour") -> DataFrame:
    """Every clock hour from the first reading to the last, each measure with its latest known value."""
    ends = weather.agg(F.min(first).alias("low"), F.max(first).alias("high")).where("low IS NOT NULL")
    hours = ends.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = hours.join(weather, "hour", "left").withColumn("month", F.date_trunc("month", "hour"))
    return carry_forward(filled, "hour", "month", list(WEATHER_MEASURES)).drop("month")


def weather_at_pickup(spark: SparkSession, tables_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Every cleaned ride with the latest weather known at its pickup, each measure by itself.

    Readings are hourly, so the gaps are filled once per hour of the calendar and
    each ride looks up its own clock hour, or the last one known.  The filled
    hours are broadcast (under 1 MB a year), and the rides are not shuffled.
    """
    trips = unified_trips(spark, tables_dir) if trips is None else trips
    weather = latest_weather(hourly_weather_table(spark, tables_dir))
    last = weather.agg(F.max("hour")).first()[0]
    hour = F.least(F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    return (trips.withColumn("_hour", hour).join(F.broadcast(weather), F.col("_hour") == F.col("hour"), "left")
            .select("service", "pickup_datetime", "pu_location_id", "do_location_id", *WEATHER_MEASURES))


def enriched_yellow(spark: SparkSession, tables_dir: str, keep_hour: bool = False,
                    drop: tuple[str, ...] = ()) -> DataFrame:
    """Every recent yellow trip, enriched (lazy plan)."""
    return enrich(read_yellow_recent(spark, tables_dir).drop("year"),
                  features_by_location(spark, tables_dir), hourly_weather_table(spark, tables_dir),
                  calendar(spark), keep_hour=keep_hour, drop=drop)


def enrich_yellow_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich every yellow trip and write the wide table as Parquet."""
    df = enriched_yellow(spark, tables_dir)
    path = out_dir or new_output_dir(spark, "enriched_yellow")
    df.write.parquet(path)
    return read_back(spark, path, df.schema)


def enrich_yellow_trips_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch variant: keep the rounded hour, drop airport_fee, write compacted CSV.

    The enriched rows are first written as Parquet and read back, which
    cuts the lineage (a lost executor re-reads the staging copy instead of
    recomputing the joins).  The staging size then sets the number of CSV
    files so each is about ``CSV_TARGET_BYTES``.
    """
    df = enriched_yellow(spark, tables_dir, keep_hour=True, drop=("airport_fee",))
    root = out_dir or new_output_dir(spark, "enriched_yellow_csv")
    staging = f"{root}/staging"
    df.write.parquet(staging)
    staged = read_back(spark, staging, df.schema)
    size = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
            .load(staging).agg(F.sum("length")).first()[0] or 0)
    files = max(1, math.ceil(size * CSV_PER_PARQUET_BYTE / CSV_TARGET_BYTES))
    csv_path = f"{root}/csv"
    write_csv(staged.repartition(files), csv_path)
    return read_csv(spark, csv_path, df.schema)


def _borough_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per (pickup borough, drop-off borough) of the enriched rows.

    Both boroughs come from a broadcast 265-row lookup joined to the trip
    scan, so the only shuffle carries at most one partial count per task and
    borough pair.  The boroughs are those of the outline rows the enriched
    table uses, so the result equals grouping the enriched table.
    """
    trips = read_yellow_recent(spark, tables_dir).select("PULocationID", "DOLocationID")
    names = zone_names_by_location(spark, tables_dir)
    pu = F.broadcast(names.select(F.col("LocationID").alias("_pu"), F.col("borough").alias("borough_pickup")))
    do = F.broadcast(names.select(F.col("LocationID").alias("_do"), F.col("borough").alias("borough_dropoff")))
    joined = (trips.join(pu, F.col("PULocationID") == F.col("_pu"), "left")
              .join(do, F.col("DOLocationID") == F.col("_do"), "left"))
    return joined.groupBy("borough_pickup", "borough_dropoff").agg(F.count(F.lit(1)).alias("trips"))


def borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips between each pickup and drop-off borough, busiest first."""
    df = _borough_pair_counts(spark, tables_dir).where(
        F.col("borough_pickup").isNotNull() & F.col("borough_dropoff").isNotNull())
    return df.orderBy(F.desc("trips"), "borough_pickup", "borough_dropoff")


def top_borough_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Benchmark query two: the ``k`` busiest borough pairs, NULL boroughs kept as a group."""
    df = _borough_pair_counts(spark, tables_dir)
    return df.orderBy(F.desc("trips"), F.asc_nulls_last("borough_pickup"),
                      F.asc_nulls_last("borough_dropoff")).limit(k)


# SQL statement of the latest known weather at each pickup, for checks.
WEATHER_AT_PICKUP_SQL = TYPED_TRIPS_SQL + ", hourly AS (" + HOURLY_WEATHER_TABLE_SQL + """)
SELECT service, pickup_datetime, pu_location_id, do_location_id, """ + ", ".join(f"{m}.{m}" for m in WEATHER_MEASURES) + """
FROM unified""" + "".join(f"""
ASOF LEFT JOIN (SELECT hour, {m} FROM hourly WHERE {m} IS NOT NULL) {m} ON pickup_datetime >= {m}.hour""" for m in WEATHER_MEASURES)
