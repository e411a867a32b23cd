"""Analyses of the raw yellow taxi trips (the recent ``yellow_trips`` files).

These are the exploratory and benchmark queries: profiles, means by hour
and calendar day, holiday and rain effects.  They run on the uncleaned
trips, so outliers and negative values are included, as in the original
analysis.  Each is a single aggregate; joins to weather and the holiday
calendar happen after a per-hour or per-date pre-aggregation, or against a
broadcast calendar, so the trip table itself is never shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.numeric import round_half_away
from hackney.functions.time import day_label, round_to_hour
from hackney.plans.weather import calendar, hourly_weather_table, with_holiday
from hackney.sources.trips import read_yellow_recent

PICKUP = "tpep_pickup_datetime"

# Rank accuracy of the approximate medians: the returned value's rank is
# within n / MEDIAN_ACCURACY of the middle rank.
MEDIAN_ACCURACY = 10_000


def yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_yellow_recent(spark, tables_dir)


def trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean passengers; mean, min and max of distance and of total amount."""
    return yellow(spark, tables_dir).agg(
        F.avg("passenger_count").alias("mean_passengers"),
        F.avg("trip_distance").alias("mean_distance"),
        F.min("trip_distance").alias("min_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.avg("total_amount").alias("mean_total"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"))


TRIP_PROFILE_SQL = """
SELECT avg(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS mean_passengers,
       avg(trip_distance) AS mean_distance, min(trip_distance) AS min_distance,
       max(trip_distance) AS max_distance, avg(total_amount) AS mean_total,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM yellow_trips
"""


def mean_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark query one: mean trip distance of all yellow trips."""
    return yellow(spark, tables_dir).agg(F.avg("trip_distance").alias("mean_distance"))


MEAN_DISTANCE_SQL = "SELECT avg(trip_distance) AS mean_distance FROM yellow_trips"


def tip_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark query three: mean tip per pickup hour, unrounded."""
    return (yellow(spark, tables_dir).groupBy(F.hour(PICKUP).alias("hour"))
            .agg(F.avg("tip_amount").alias("mean_tip")).orderBy("hour"))


TIP_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, avg(tip_amount) AS mean_tip
FROM yellow_trips GROUP BY 1 ORDER BY 1
"""


def fare_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per pickup hour, to two decimals, negative fares included."""
    return (yellow(spark, tables_dir).groupBy(F.hour(PICKUP).alias("hour"))
            .agg(round_half_away(F.avg("fare_amount"), 2).alias("mean_fare")).orderBy("hour"))


FARE_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, round(avg(fare_amount), 2) AS mean_fare
FROM yellow_trips GROUP BY 1 ORDER BY 1
"""


def distance_by_calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance per (month, day) of the year, all years pooled, with a label."""
    df = yellow(spark, tables_dir)
    return (df.groupBy(F.month(PICKUP).alias("month"), F.dayofmonth(PICKUP).alias("day"))
            .agg(round_half_away(F.avg("trip_distance"), 2).alias("mean_distance"))
            .select("month", "day", day_label(F.col("month"), F.col("day")).alias("day_label"),
                    "mean_distance")
            .orderBy("month", "day"))


DISTANCE_BY_CALENDAR_DAY_SQL = """
SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day,
       CAST(day(tpep_pickup_datetime) AS VARCHAR) || '-' || CAST(month(tpep_pickup_datetime) AS VARCHAR) AS day_label,
       round(avg(trip_distance), 2) AS mean_distance
FROM yellow_trips GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def approx_median_distance_by_calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median distance per (month, day), all years pooled.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation combines partially on each task and no group is ever
    gathered in one place.
    """
    df = yellow(spark, tables_dir).where(F.col("trip_distance").isNotNull())
    return (df.groupBy(F.month(PICKUP).alias("month"), F.dayofmonth(PICKUP).alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("trip_distance", 0.5, MEDIAN_ACCURACY).alias("median_distance"))
            .orderBy("month", "day"))


def approx_median_fare_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median fare per pickup hour of day, negatives included."""
    df = yellow(spark, tables_dir).where(F.col("fare_amount").isNotNull())
    return (df.groupBy(F.hour(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.percentile_approx("fare_amount", 0.5, MEDIAN_ACCURACY).alias("median_fare"))
            .orderBy("hour"))


def holiday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance and tip on holiday and other trips (holiday of the rounded pickup)."""
    df = with_holiday(yellow(spark, tables_dir), PICKUP, calendar(spark))
    return (df.groupBy("is_holiday")
            .agg(round_half_away(F.avg("trip_distance"), 2).alias("mean_distance"),
                 round_half_away(F.avg("tip_amount"), 2).alias("mean_tip")))


def daily_trips_by_holiday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trips per calendar date, for holiday and for other trips.

    The flag uses the rounded pickup while the date is the unrounded one,
    so a date may count under both flags.  Dates without trips are absent.
    """
    df = with_holiday(yellow(spark, tables_dir), PICKUP, calendar(spark))
    per_date = df.groupBy("is_holiday", F.to_date(PICKUP).alias("date")).agg(
        F.count(F.lit(1)).alias("trips"))
    return per_date.groupBy("is_holiday").agg(
        F.count(F.lit(1)).alias("days"),
        F.round(F.avg("trips"), 0).alias("mean_daily_trips"))


def rain_effect(spark: SparkSession, tables_dir: str, threshold_mm: float = 0.5) -> DataFrame:
    """Mean distance and tip in rainy (rain >= threshold) and dry pickup hours.

    Trips are first summed per rounded pickup hour, which bounds the join
    to the weather table by the number of hours, not the number of trips.
    Hours whose rain is NULL or missing fall in neither group.
    """
    per_hour = (yellow(spark, tables_dir)
                .groupBy(round_to_hour(PICKUP).alias("hour"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.sum("trip_distance").alias("sum_distance"),
                     F.count("trip_distance").alias("n_distance"),
                     F.sum("tip_amount").alias("sum_tip"),
                     F.count("tip_amount").alias("n_tip")))
    weather = hourly_weather_table(spark, tables_dir).select("hour", "rain").where(
        F.col("rain").isNotNull())
    joined = per_hour.join(weather, "hour", "inner")
    return (joined.groupBy((F.col("rain") >= threshold_mm).alias("rainy"))
            .agg(F.sum("trips").alias("trips"),
                 round_half_away(F.try_divide(F.sum("sum_distance"), F.sum("n_distance")), 2)
                 .alias("mean_distance"),
                 round_half_away(F.try_divide(F.sum("sum_tip"), F.sum("n_tip")), 2).alias("mean_tip")))
