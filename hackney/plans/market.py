"""Market structure within the for-hire services, and tipping and airport demand.

These extend the cross-service market-share view: how concentrated
dispatching is among for-hire bases, how the app companies split the
high-volume rides month by month, how tips depend on the payment type, and
how much of each service's demand touches the airports.  All run on the
cleaned trips; hot keys (one base or one licence carries most rows) only
cost a partial aggregate per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.numeric import safe_ratio
from hackney.functions.time import month_start
from hackney.operators.ranking import share_of_total
from hackney.plans.cleaning import TYPED_TRIPS_SQL, cleaned, unified_trips
from hackney.sources.dimensions import read_zones
from hackney.sources.trips import FHV, HVFHV, YELLOW

# Zone types of the lookup that are airports.
AIRPORT_SERVICE_ZONES = ("Airports", "Airfield")


def fhv_base_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned for-hire dispatches per year and dispatching base, with the base's share and rank."""
    df = cleaned(spark, tables_dir, FHV).groupBy("year", "dispatching_base_num").agg(
        F.count(F.lit(1)).alias("rides"))
    df = share_of_total(df, ["year"], "rides")
    w = Window.partitionBy("year").orderBy(F.desc("rides"), F.asc("dispatching_base_num"))
    return df.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "year", "rank", "dispatching_base_num", "rides", "share").orderBy("year", "rank")


FHV_BASE_SHARE_BY_YEAR_SQL = TYPED_TRIPS_SQL + """
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, dispatching_base_num) AS INTEGER) AS rank,
       dispatching_base_num, count(*) AS rides, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM fhv_clean GROUP BY year, dispatching_base_num ORDER BY 1, 2"""


def hvfhv_license_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned high-volume rides per month and licence, with the licence's share of the month."""
    df = cleaned(spark, tables_dir, HVFHV).groupBy(
        month_start("pickup_datetime").alias("month"), "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("base_passenger_fare").alias("fares"))
    return share_of_total(df, ["month"], "rides").orderBy("month", "hvfhs_license_num")


HVFHV_LICENSE_SHARE_BY_MONTH_SQL = TYPED_TRIPS_SQL + """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, hvfhs_license_num, count(*) AS rides,
       sum(base_passenger_fare) AS fares, count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', pickup_datetime) AS DATE)) AS share
FROM hvfhv_clean GROUP BY 1, 2 ORDER BY 1, 2"""


def wait_times_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from request to pickup of cleaned high-volume rides, per pickup zone and hour of the request.

    Shows where and when riders wait longest.  Median and 90th percentile are
    waits that occur.  Rides without a request time, or requested after the
    pickup, are left out.
    """
    wait = F.expr("timestampdiff(MICROSECOND, request_datetime, pickup_datetime) / 60000000D")
    rides = cleaned(spark, tables_dir, HVFHV).select("PULocationID", F.hour("request_datetime").alias("hour"), wait.alias("wait"))
    reached = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY wait)")
    return rides.where("wait >= 0").groupBy("PULocationID", "hour").agg(
        F.count(F.lit(1)).alias("rides"), reached(0.5).alias("median_wait"), reached(0.9).alias("p90_wait"))


WAIT_TIMES_BY_ZONE_SQL = TYPED_TRIPS_SQL + """,
waits AS (SELECT PULocationID, CAST(hour(request_datetime) AS INTEGER) AS hour,
                 date_diff('microsecond', request_datetime, pickup_datetime) / 60000000.0 AS wait FROM hvfhv_clean),
ranked AS (SELECT *, row_number() OVER (PARTITION BY PULocationID, hour ORDER BY wait) AS place,
                  count(*) OVER (PARTITION BY PULocationID, hour) AS rides FROM waits WHERE wait >= 0)
SELECT PULocationID, hour, count(*) AS rides, min(wait) FILTER (WHERE place * 2 >= rides) AS median_wait,
       min(wait) FILTER (WHERE place * 10 >= rides * 9) AS p90_wait
FROM ranked GROUP BY PULocationID, hour"""


def tip_rate_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned yellow rides per payment type: mean tip and tips as a share of fares.

    Tips are recorded for card payments only, so the other types show how
    much of the tipping is invisible in the data.
    """
    df = cleaned(spark, tables_dir, YELLOW)
    return (df.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("rides"), F.avg("tip_amount").alias("mean_tip"),
                 safe_ratio(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"))
            .orderBy("payment_type"))


TIP_RATE_BY_PAYMENT_TYPE_SQL = TYPED_TRIPS_SQL + """
SELECT payment_type, count(*) AS rides, avg(tip_amount) AS mean_tip,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate
FROM yellow_clean GROUP BY 1 ORDER BY 1"""


def airport_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and month: cleaned rides touching an airport zone, and their share.

    Airport zones come from the zone lookup's zone type; the lookup is
    broadcast, so the trip rows are not shuffled for the join.
    """
    airports = F.broadcast(read_zones(spark, tables_dir)
                           .where(F.col("service_zone").isin(*AIRPORT_SERVICE_ZONES))
                           .select(F.col("LocationID").alias("_airport")))
    df = unified_trips(spark, tables_dir)
    pu = airports.select(F.col("_airport").alias("_pu_airport"))
    do = airports.select(F.col("_airport").alias("_do_airport"))
    flagged = (df.join(pu, F.col("pu_location_id") == F.col("_pu_airport"), "left")
               .join(do, F.col("do_location_id") == F.col("_do_airport"), "left"))
    from_airport = F.col("_pu_airport").isNotNull()
    to_airport = F.col("_do_airport").isNotNull()
    out = flagged.groupBy("service", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(from_airport).alias("from_airport"),
        F.count_if(to_airport).alias("to_airport"),
        F.count_if(from_airport | to_airport).alias("airport_rides"))
    return out.withColumn("airport_share", safe_ratio(F.col("airport_rides"), F.col("rides"))).orderBy(
        "service", "month")


AIRPORT_TRIP_SHARE_SQL = TYPED_TRIPS_SQL + """,
airports AS (SELECT LocationID FROM taxi_zones WHERE service_zone IN ('Airports', 'Airfield'))
SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS rides,
       count(*) FILTER (WHERE pu_location_id IN (SELECT LocationID FROM airports)) AS from_airport,
       count(*) FILTER (WHERE do_location_id IN (SELECT LocationID FROM airports)) AS to_airport,
       count(*) FILTER (WHERE pu_location_id IN (SELECT LocationID FROM airports)
                           OR do_location_id IN (SELECT LocationID FROM airports)) AS airport_rides,
       airport_rides / count(*) AS airport_share
FROM unified GROUP BY 1, 2 ORDER BY 1, 2"""
