"""Weather and holiday dimensions, keyed the way trips join them.

Trips join weather on the pickup rounded to the nearest hour (ties to the
even hour), and the holiday flag uses the date of that rounded hour, so a
pickup at 23:45 on 3 July belongs to 4 July.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.time import holiday_calendar, holidays, round_to_hour
from hackney.sources.dimensions import WEATHER_MEASURES, read_weather
from hackney.sources.tables import read_table
from hackney.sources.trips import SERVICES


def hourly_weather(weather: DataFrame) -> DataFrame:
    """One row per rounded clock hour present in ``weather``.

    The fall-back hour appears twice a year; its measures are averaged over
    the non-NULL values, so joining on the hour keeps the trip count.
    Missing hours stay missing.
    """
    return (weather.groupBy(round_to_hour("time").alias("hour"))
            .agg(*[F.avg(m).alias(m) for m in WEATHER_MEASURES]))


def hourly_weather_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather with one row per clock hour, ready to join on the rounded pickup."""
    return hourly_weather(read_weather(spark, tables_dir))


def with_holiday(df: DataFrame, ts: str, calendar: DataFrame, flag: str = "is_holiday") -> DataFrame:
    """Add ``flag``: the date of ``ts`` rounded to the hour is a holiday.

    The calendar has about a dozen rows per year, so it is broadcast and
    the trips are not shuffled.  A NULL time gives false.
    """
    cal = F.broadcast(calendar.select(F.col("holiday_date").alias("_holiday_date")))
    keyed = df.withColumn("_rounded_date", F.to_date(round_to_hour(ts)))
    joined = keyed.join(cal, keyed["_rounded_date"] == cal["_holiday_date"], "left")
    return joined.withColumn(flag, F.col("_holiday_date").isNotNull()).drop("_rounded_date", "_holiday_date")


def calendar(spark: SparkSession) -> DataFrame:
    """The default holiday calendar (US federal holidays with observed days)."""
    return holiday_calendar(spark)


def trip_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holidays of every calendar year from the earliest to the latest pickup of all services.

    Pickups count at the nearest hour, as for the holiday flag of trips.
    """
    ends = None
    for s in SERVICES:
        for table, layout in s.layouts:
            found = read_table(spark, tables_dir, table, layout).agg(F.min(s.pickup).alias("first"), F.max(s.pickup).alias("last"))
            ends = found if ends is None else ends.unionByName(found)
    span = ends.agg(F.year(round_to_hour(F.min("first"))).alias("first"), F.year(round_to_hour(F.max("last"))).alias("last"))
    # The next year's New Year's Day can make 31 December a holiday.
    years = span.select("first", "last", F.explode(F.sequence(F.col("first"), F.col("last") + 1)).alias("y"))
    found = holidays(years.select("y")).join(F.broadcast(span), F.year("holiday_date").between(F.col("first"), F.col("last")))
    return found.select("holiday_date", "name", "is_observed").orderBy("holiday_date")


# SQL statement of the hourly weather table (nearest hour, ties to the even hour), for checks.
HOURLY_WEATHER_TABLE_SQL = """
SELECT h AS hour,
       avg(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END) AS temperature_2m,
       avg(CASE WHEN isnan(rain) THEN NULL ELSE rain END) AS rain,
       avg(CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END) AS snowfall,
       avg(CASE WHEN isnan(snow_depth) THEN NULL ELSE snow_depth END) AS snow_depth,
       avg(CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END) AS wind_speed_10m,
       avg(CASE WHEN isnan(wind_gusts_10m) THEN NULL ELSE wind_gusts_10m END) AS wind_gusts_10m
FROM (SELECT *, CASE WHEN date_diff('microsecond', date_trunc('hour', time), time) > 1800000000
                       OR (date_diff('microsecond', date_trunc('hour', time), time) = 1800000000 AND hour(time) % 2 = 1)
                     THEN date_trunc('hour', time) + INTERVAL 1 HOUR ELSE date_trunc('hour', time) END AS h
      FROM weather_hourly)
GROUP BY h"""
