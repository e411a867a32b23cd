"""Ride demand per borough over time: days that stand out, and an hourly forecast.

All cleaned services count together.  Trips are counted per zone and day or
hour before the zone lookup is joined, so everything after the first
aggregate grows with the calendar and not with the number of trips.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.time import hour_start, year_range_filter
from hackney.plans.cleaning import TYPED_TRIPS_SQL, unified_trips
from hackney.plans.weather import calendar, hourly_weather_table
from hackney.sources.dimensions import WEATHER_MEASURES, read_zones


def rides_by_borough(spark: SparkSession, tables_dir: str, period: Column, name: str,
                     years: tuple[int, int] | None = None) -> DataFrame:
    """Cleaned rides of all services per pickup borough and ``period``; unlisted zones are left out.

    ``years`` are the first and last pickup year to read; without them all are read.
    """
    trips = unified_trips(spark, tables_dir)
    if years:
        trips = trips.where(year_range_filter("pickup_datetime", *years))
    per_zone = (trips.groupBy(F.col("pu_location_id").alias("LocationID"), period.alias(name))
                .agg(F.count(F.lit(1)).alias("rides")))
    zones = read_zones(spark, tables_dir).select("LocationID", F.col("Borough").alias("borough"))
    return per_zone.join(zones, "LocationID").groupBy("borough", name).agg(F.sum("rides").alias("rides"))


def unusual_demand_days(spark: SparkSession, tables_dir: str, limit: float = 3.0) -> DataFrame:
    """Dates on which a borough's rides differ from the same weekday of the eight weeks before.

    The score is the difference from their mean in sample standard deviations;
    dates with a score of at least ``limit`` up or down are returned.
    """
    counts = rides_by_borough(spark, tables_dir, F.to_date("pickup_datetime"), "ride_date").where("ride_date IS NOT NULL")
    # One row of at most a dozen borough names and two dates.
    span = counts.agg(F.collect_set("borough").alias("boroughs"), F.sequence(F.min("ride_date"), F.max("ride_date")).alias("dates"))
    grid = span.select("dates", F.explode("boroughs").alias("borough")).select("borough", F.explode("dates").alias("ride_date"))
    days = grid.join(counts, ["borough", "ride_date"], "left").fillna(0, ["rides"])
    weeks_before = Window.partitionBy("borough", F.weekday("ride_date")).orderBy("ride_date").rowsBetween(-8, -1)
    compared = days.select("borough", "ride_date", "rides", F.count("rides").over(weeks_before).alias("weeks"),
                           F.avg("rides").over(weeks_before).alias("usual_rides"),
                           F.stddev_samp("rides").over(weeks_before).alias("deviation")).where("weeks = 8 AND deviation > 0")
    return (compared.withColumn("score", (F.col("rides") - F.col("usual_rides")) / F.col("deviation"))
            .where(F.abs("score") >= limit).select("borough", "ride_date", "rides", "usual_rides", "score"))


UNUSUAL_DEMAND_DAYS_SQL = TYPED_TRIPS_SQL + """,
counts AS (SELECT Borough AS borough, CAST(pickup_datetime AS DATE) AS ride_date, count(*) AS rides
           FROM unified JOIN taxi_zones ON pu_location_id = LocationID GROUP BY 1, 2),
days AS (SELECT b.borough, CAST(d.ride_date AS DATE) AS ride_date, coalesce(c.rides, 0) AS rides
         FROM (SELECT DISTINCT borough FROM counts) b
         CROSS JOIN (SELECT unnest(generate_series(min(ride_date), max(ride_date), INTERVAL 1 DAY)) AS ride_date FROM counts) d
         LEFT JOIN counts c ON c.borough = b.borough AND c.ride_date = CAST(d.ride_date AS DATE)),
compared AS (SELECT d.borough, d.ride_date, d.rides, avg(p.rides) AS usual_rides, stddev_samp(p.rides) AS deviation
             FROM days d CROSS JOIN range(1, 9) w(weeks)
             JOIN days p ON p.borough = d.borough AND p.ride_date = d.ride_date - CAST(7 * weeks AS INTEGER)
             GROUP BY 1, 2, 3 HAVING count(*) = 8)
SELECT borough, ride_date, rides, usual_rides, (rides - usual_rides) / deviation AS score
FROM compared WHERE deviation > 0 AND abs((rides - usual_rides) / deviation) >= 3"""


def _year_of_hours(boroughs: DataFrame, year: int) -> DataFrame:
    """One row per borough and clock hour of ``year``."""
    return boroughs.select("borough", F.explode(F.expr(
        f"sequence(TIMESTAMP_NTZ '{year}-01-01 00:00:00', TIMESTAMP_NTZ '{year}-12-31 23:00:00', INTERVAL 1 HOUR)")).alias("hour"))


def _described(hours: DataFrame, known: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Features of each borough and hour, from the demand ``known`` of the year before, calendar and weather.

    Averages over the same weekday and hour follow a borough closely but are
    noisy where rides are few; those over all hours of the day, all days of
    the week and all of the year are steadier.  The model weighs them.
    """
    weekday, clock = F.weekday("hour"), F.hour("hour")
    known = known.select("borough", "rides", weekday.alias("weekday"), clock.alias("clock"), F.month("hour").alias("month"))
    out = hours.select("*", weekday.alias("weekday"), clock.alias("clock"), F.month("hour").alias("month"))
    for name, keys in PROFILES.items():
        out = out.join(known.groupBy("borough", *keys).agg(F.avg("rides").alias(name)), ["borough", *keys], "left")
    pooled = F.try_divide(F.col("by_clock") * F.col("by_weekday"), F.col("overall"))
    out = out.withColumn("pooled", F.coalesce(pooled, F.lit(0.0)))
    out = out.join(weather, "hour", "left").join(
        holidays.select(F.col("holiday_date").alias("_day")), F.to_date("hour") == F.col("_day"), "left")
    # Weather and holidays scale a borough's usual demand.
    scaled = [(F.col("pooled") * F.coalesce(F.col(m), F.lit(0.0))).alias(f"{m}_effect") for m in WEATHER_MEASURES]
    return out.select("borough", "hour", "rides", "pooled", *PROFILES,
                      (F.col("pooled") * F.col("_day").isNotNull().cast("double")).alias("holiday_effect"), *scaled)


PROFILES = {"by_weekday_and_clock": ["weekday", "clock"], "by_clock": ["clock"], "by_weekday": ["weekday"],
            "by_month": ["month"], "overall": []}


def forecast_borough_demand(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Forecast every borough's rides in each hour of ``year``, next to the rides that came.

    A ridge regression learns on the year before, from the averages of the
    year before that, the calendar and the weather; it then forecasts ``year``
    from the averages of the last known year.  Rides of ``year`` itself are
    only reported.  Both tables have one row per borough and hour.
    """
    boroughs = read_zones(spark, tables_dir).select(F.col("Borough").alias("borough")).distinct()
    counts = rides_by_borough(spark, tables_dir, hour_start("pickup_datetime"), "hour", (year - 2, year)).persist()
    before, last, target = (_year_of_hours(boroughs, y).join(counts, ["borough", "hour"], "left").fillna(0, ["rides"])
                            for y in (year - 2, year - 1, year))
    weather, holidays = hourly_weather_table(spark, tables_dir), calendar(spark)
    past = _described(last, before, weather, holidays)
    features = [c for c in past.columns if c not in ("borough", "hour", "rides")]
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    model = LinearRegression(labelCol="rides", predictionCol="raw", regParam=0.01, elasticNetParam=0.0, solver="normal").fit(
        vectors.transform(past))
    forecast = model.transform(vectors.transform(_described(target, last, weather, holidays)))
    return forecast.select("borough", "hour", "rides", F.greatest(F.col("raw"), F.lit(0.0)).alias("predicted_rides"))
