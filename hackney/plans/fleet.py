"""Fleet sizing: how many rides are under way at once, and how many could be shared.

A raw record that repeats another one is the same ride, so both jobs first drop
rows that are equal in all columns.  After that they work on moments and
five-minute slots instead of rides: the rows of one service's day, or of one
route, are then bounded by the calendar and not by the number of rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.plans.cleaning import UNIFIED_TRIPS_SQL, unified_trips

ROUTE = ("service", "pu_location_id", "do_location_id")


def most_under_way(rides: DataFrame) -> DataFrame:
    """(service, ride_date, peak_rides, peak_at) of ``rides`` (service, pickup_datetime, dropoff_datetime).

    A ride counts from its pickup until just before its drop-off, on every date
    that it touches.  ``peak_at`` is the first moment of the date with that many
    rides.  Dates without a ride under way have no row; rides without a drop-off
    are left out.
    """
    ends = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
    moments = (rides.where("pickup_datetime < dropoff_datetime").select("service", ends.alias("end"))
               .groupBy("service", F.col("end.at").alias("at")).agg(F.sum("end.change").alias("change"))
               .withColumn("ride_date", F.to_date("at")))

    # Rides still under way at midnight open the next date, and each date up to the next one with a pickup or drop-off.
    by_date = Window.partitionBy("service").orderBy("ride_date")
    days = moments.groupBy("service", "ride_date").agg(F.sum("change").alias("change")).select(
        "service", "ride_date", F.sum("change").over(by_date).alias("change"), F.lead("ride_date").over(by_date).alias("next_date"))
    midnights = days.where("change > 0").select(
        "service", "change", F.explode(F.sequence(F.date_add("ride_date", 1), "next_date")).alias("ride_date"))
    opened = midnights.select("service", F.col("ride_date").cast("timestamp_ntz").alias("at"), "change", "ride_date")

    # Moments of equal time are peers in the window's range, so midnight's own changes count at midnight.
    so_far = Window.partitionBy("service", "ride_date").orderBy("at")
    levels = moments.unionByName(opened).withColumn("under_way", F.sum("change").over(so_far))
    return (levels.groupBy("service", "ride_date")
            .agg(F.max("under_way").alias("peak_rides"), F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at"))
            .where("peak_rides > 0"))


def peak_rides_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and date: the most cleaned rides under way at once, and when that was first so."""
    return most_under_way(unified_trips(spark, tables_dir).distinct())


def pooled_pairs(rides: DataFrame) -> DataFrame:
    """Per route of ``rides`` (service, zone ids, pickup_datetime): rides, and the most pairs that can share a car.

    Two rides of a route can share when their pickups are at most five minutes
    apart.  In a run of rides without a longer gap, neighbours can always be
    paired, so a run of n rides saves n // 2.  All rides of a five-minute slot
    belong to one run; only the slots are put in order.
    """
    slots = rides.groupBy(*ROUTE, F.window("pickup_datetime", "5 minutes")["start"].alias("slot")).agg(
        F.count(F.lit(1)).alias("rides"), F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last"))
    in_order = Window.partitionBy(*ROUTE).orderBy("slot")
    gap = F.col("first") > F.lag("last").over(in_order) + F.expr("INTERVAL 5 MINUTES")
    runs = (slots.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("run", F.sum("gap").over(in_order))
            .groupBy(*ROUTE, "run").agg(F.sum("rides").alias("rides")))
    return (runs.groupBy(*ROUTE).agg(F.sum("rides").alias("rides"), F.sum(F.expr("rides DIV 2")).alias("saved_rides"))
            .withColumn("saved_share", F.col("saved_rides") / F.col("rides")))


def poolable_rides_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and route: cleaned rides, and how many of them pooling in pairs would save."""
    rides = unified_trips(spark, tables_dir).where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    return pooled_pairs(rides.distinct())


# Counts the rides under way at every pickup and every midnight, one by one.
PEAK_RIDES_UNDER_WAY_SQL = f"""
WITH rides AS (SELECT DISTINCT * FROM ({UNIFIED_TRIPS_SQL}) WHERE dropoff_datetime IS NOT NULL),
moments AS (
  SELECT DISTINCT service, pickup_datetime AS moment FROM rides
  UNION
  SELECT service, unnest(generate_series(date_trunc('day', pickup_datetime)::TIMESTAMP, dropoff_datetime, INTERVAL 1 DAY)) FROM rides),
levels AS (
  SELECT m.service, m.moment, count(*) AS under_way
  FROM moments m JOIN rides r ON r.service = m.service AND r.pickup_datetime <= m.moment AND r.dropoff_datetime > m.moment
  GROUP BY ALL)
SELECT service, moment::DATE AS ride_date, max(under_way) AS peak_rides, arg_min(moment, (-under_way, moment)) AS peak_at
FROM levels GROUP BY ALL"""

# Numbers the runs of rides without a gap of more than five minutes, ride by ride.
POOLABLE_RIDES_BY_ROUTE_SQL = f"""
WITH rides AS (
  SELECT DISTINCT * FROM ({UNIFIED_TRIPS_SQL}) WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
gaps AS (
  SELECT service, pu_location_id, do_location_id, pickup_datetime,
         pickup_datetime > lag(pickup_datetime) OVER route + INTERVAL 5 MINUTE AS gap
  FROM rides WINDOW route AS (PARTITION BY service, pu_location_id, do_location_id ORDER BY pickup_datetime)),
runs AS (
  SELECT service, pu_location_id, do_location_id,
         sum(coalesce(gap, false)::INT) OVER (PARTITION BY service, pu_location_id, do_location_id ORDER BY pickup_datetime) AS run
  FROM gaps),
sizes AS (SELECT service, pu_location_id, do_location_id, run, count(*) AS n FROM runs GROUP BY ALL)
SELECT service, pu_location_id, do_location_id, sum(n)::BIGINT AS rides, sum(n // 2)::BIGINT AS saved_rides,
       sum(n // 2) / sum(n) AS saved_share
FROM sizes GROUP BY ALL"""
