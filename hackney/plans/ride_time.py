"""How long a ride will take, learnt from past rides.

The forecast is a median of earlier rides that resemble the new one.  Alike
means, step by step: any ride, the same service, the same boroughs, the same
zones, the same zones at the same hour.  The finer the group, the fewer rides
it has, so each step moves the forecast towards its own median only as far as
its number of rides warrants.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.time import year_range_filter
from hackney.plans.cleaning import unified_trips
from hackney.sources.dimensions import read_zones

_BOROUGHS = ("service", "pu_borough", "do_borough")
_ZONES = ("service", "pu_location_id", "do_location_id")
STEPS = (("service",), _BOROUGHS, _ZONES, _ZONES + ("hour",))
#: With this many rides, a group's own median counts as much as the coarser forecast.
STEADY_RIDES = 300


def _timed(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Rides with a drop-off and both zones, with their boroughs, pickup hour and minutes."""
    boroughs = zones.groupBy("LocationID").agg(F.min("Borough").alias("borough"))
    out = rides.where("dropoff_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
    for end in ("pu", "do"):
        named = boroughs.select(F.col("LocationID").alias(f"{end}_location_id"), F.col("borough").alias(f"{end}_borough"))
        out = out.join(named, f"{end}_location_id", "left").fillna("", f"{end}_borough")
    seconds = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)") / 1e6
    return out.withColumn("hour", F.hour("pickup_datetime")).withColumn("minutes", seconds / 60)


def expected_minutes(past: DataFrame, kinds: DataFrame) -> DataFrame:
    """``kinds`` (the columns of all ``STEPS``) with ``predicted_minutes``, learnt from ``past``; 0 without past rides."""
    # One row, the median of all past rides, goes to every kind.
    out = kinds.join(F.broadcast(past.agg(F.percentile_approx("minutes", 0.5).alias("usual"))))
    forecast = F.coalesce("usual", F.lit(0.0))
    for step in STEPS:
        groups = past.groupBy(*step).agg(F.percentile_approx("minutes", 0.5).alias("own"), F.count(F.lit(1)).alias("n"))
        weight = F.coalesce(F.col("n") / (F.col("n") + STEADY_RIDES), F.lit(0.0))
        out = (out.join(groups, list(step), "left")
               .withColumn("usual", forecast + weight * (F.coalesce("own", forecast) - forecast)).drop("own", "n"))
    return out.withColumnRenamed("usual", "predicted_minutes")


def predict_trip_minutes(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Every cleaned ride of ``year`` with its minutes and those expected at its pickup.

    Learns only from rides that ended before the year began.  Forecasts are made
    once for each kind of ride, of which there are at most as many as pairs of
    zones, hours and services.
    """
    rides = _timed(unified_trips(spark, tables_dir), read_zones(spark, tables_dir))
    past = rides.where(F.col("dropoff_datetime") < F.lit(datetime(year, 1, 1)).cast("timestamp_ntz"))
    new = rides.where(year_range_filter("pickup_datetime", year, year))
    keys = list(dict.fromkeys(c for step in STEPS for c in step))
    forecast = expected_minutes(past, new.select(*keys).distinct())
    return new.join(forecast, keys).select("service", "pickup_datetime", "pu_location_id", "do_location_id", "minutes", "predicted_minutes")
