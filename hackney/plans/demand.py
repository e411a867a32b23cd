"""Demand, route and market-share analytics over the unified cleaned trips.

Every query here starts from ``hackney.plans.cleaning.unified_trips`` (the
four cleaned services in shared names) and aggregates before anything else,
so joins to the zone lookup touch at most one row per service and zone pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.numeric import safe_ratio
from hackney.functions.time import duration_seconds, month_start, round_to_hour
from hackney.operators.ranking import share_of_total, top_k_per_group
from hackney.plans.cleaning import TYPED_TRIPS_SQL, unified_trips
from hackney.plans.weather import calendar, hourly_weather_table, with_holiday
from hackney.sources.dimensions import read_zones
from hackney.sources.trips import GREEN, HVFHV, SERVICES, YELLOW

SERVICE_NAMES = tuple(s.name for s in SERVICES)


def trips_of(spark: SparkSession, tables_dir: str, trips: DataFrame | None = None,
             services=SERVICES) -> DataFrame:
    """The unified cleaned trips: ``trips`` when given (for example the table
    written by ``unify_trip_services``), else built from the raw tables."""
    if trips is None:
        return unified_trips(spark, tables_dir, services=services)
    names = [s.name for s in services]
    return trips if len(names) == len(SERVICES) else trips.where(F.col("service").isin(*names))


def rides_per_month(spark: SparkSession, tables_dir: str,
                    trips: DataFrame | None = None) -> DataFrame:
    """Cleaned rides per service and calendar month (first day of the month)."""
    df = trips_of(spark, tables_dir, trips)
    return (df.groupBy("service", month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("rides")).orderBy("service", "month"))


def _side_by_side(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with each service's ride count as its own column."""
    return df.groupBy(key).agg(
        *[F.count_if(F.col("service") == s).alias(f"{s}_rides") for s in SERVICE_NAMES])


def market_share_by_month(spark: SparkSession, tables_dir: str,
                          trips: DataFrame | None = None) -> DataFrame:
    """Monthly rides of the four services side by side, with percentage shares.

    A zero total is replaced by 1, so an empty month never divides by zero.
    """
    df = trips_of(spark, tables_dir, trips).select(
        "service", month_start("pickup_datetime").alias("month"))
    wide = _side_by_side(df, "month")
    total = sum((F.col(f"{s}_rides") for s in SERVICE_NAMES), F.lit(0))
    wide = wide.withColumn("total_rides", total.cast("long"))
    denom = F.greatest(F.col("total_rides"), F.lit(1)).cast("double")
    return wide.select(
        "month", *[f"{s}_rides" for s in SERVICE_NAMES], "total_rides",
        *[(F.col(f"{s}_rides") / denom * 100).alias(f"{s}_pct") for s in SERVICE_NAMES]
    ).orderBy("month")


def daily_rides_by_service(spark: SparkSession, tables_dir: str,
                           trips: DataFrame | None = None) -> DataFrame:
    """Cleaned rides per pickup date for the four services side by side, zero-filled."""
    df = trips_of(spark, tables_dir, trips).select(
        "service", F.to_date("pickup_datetime").alias("pickup_date"))
    wide = _side_by_side(df, "pickup_date")
    total = sum((F.col(f"{s}_rides") for s in SERVICE_NAMES), F.lit(0))
    return wide.withColumn("total_rides", total.cast("long")).orderBy("pickup_date")


def _demand_profile(spark: SparkSession, tables_dir: str, part: F.Column, name: str,
                    trips: DataFrame | None = None) -> DataFrame:
    df = trips_of(spark, tables_dir, trips)
    counts = df.groupBy("service", part.alias(name)).agg(F.count(F.lit(1)).alias("rides"))
    return share_of_total(counts, ["service"], "rides").orderBy("service", name)


def demand_by_hour(spark: SparkSession, tables_dir: str,
                   trips: DataFrame | None = None) -> DataFrame:
    """Share of each service's cleaned rides per pickup hour of day."""
    return _demand_profile(spark, tables_dir, F.hour("pickup_datetime"), "hour", trips)


def demand_by_weekday(spark: SparkSession, tables_dir: str,
                      trips: DataFrame | None = None) -> DataFrame:
    """Share of each service's cleaned rides per weekday (Monday is 0)."""
    return _demand_profile(spark, tables_dir, F.weekday("pickup_datetime"), "weekday", trips)


def demand_by_month(spark: SparkSession, tables_dir: str,
                    trips: DataFrame | None = None) -> DataFrame:
    """Share of each service's cleaned rides per month of the year, years pooled."""
    return _demand_profile(spark, tables_dir, F.month("pickup_datetime"), "month", trips)


def _top_zones(spark: SparkSession, tables_dir: str, zone_col: str, k: int,
               trips: DataFrame | None = None) -> DataFrame:
    df = trips_of(spark, tables_dir, trips).where(F.col(zone_col).isNotNull())
    counts = df.groupBy("service", F.col(zone_col).alias("location_id")).agg(
        F.count(F.lit(1)).alias("rides"))
    counts = share_of_total(counts, ["service"], "rides")
    top = top_k_per_group(counts, ["service"], [F.desc("rides"), F.asc("location_id")], k)
    zones = F.broadcast(read_zones(spark, tables_dir).select(
        F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"),
        F.col("Borough").alias("borough")))
    return (top.join(zones, "location_id", "left")
            .select("service", F.col("rank").cast("int").alias("rank"), "location_id", "zone",
                    "borough", "rides", "share")
            .orderBy("service", "rank"))


def top_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 10,
                     trips: DataFrame | None = None) -> DataFrame:
    """The ``k`` busiest pickup zones of each service, with zone name and borough."""
    return _top_zones(spark, tables_dir, "pu_location_id", k, trips)


def top_dropoff_zones(spark: SparkSession, tables_dir: str, k: int = 10,
                      trips: DataFrame | None = None) -> DataFrame:
    """The ``k`` busiest drop-off zones of each service, with zone name and borough."""
    return _top_zones(spark, tables_dir, "do_location_id", k, trips)


def top_routes(spark: SparkSession, tables_dir: str, k: int = 10,
               trips: DataFrame | None = None) -> DataFrame:
    """The ``k`` busiest zone-to-zone routes of each service, with route means."""
    df = trips_of(spark, tables_dir, trips).where(
        F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    routes = df.groupBy("service", "pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg(duration_seconds("pickup_datetime", "dropoff_datetime") / 60).alias("mean_minutes"),
        F.avg("fare_amount").alias("mean_fare"),
        F.sum("passenger_count").alias("passengers"))
    top = top_k_per_group(routes, ["service"], [F.desc("rides"), F.asc("pu_location_id"),
                                                F.asc("do_location_id")], k)
    return top.select("service", F.col("rank").cast("int").alias("rank"), "pu_location_id",
                      "do_location_id", "rides", "mean_distance", "mean_minutes", "mean_fare",
                      "passengers",
                      (F.col("pu_location_id") == F.col("do_location_id")).alias("same_zone")
                      ).orderBy("service", "rank")


def passenger_distribution(spark: SparkSession, tables_dir: str,
                           trips: DataFrame | None = None) -> DataFrame:
    """Cleaned taxi rides per passenger count (NULL its own group) and service."""
    df = trips_of(spark, tables_dir, trips, (YELLOW, GREEN))
    counts = df.groupBy("service", "passenger_count").agg(F.count(F.lit(1)).alias("rides"))
    return share_of_total(counts, ["service"], "rides").orderBy("service", "passenger_count")


def zone_flow_balance(spark: SparkSession, tables_dir: str,
                      trips: DataFrame | None = None) -> DataFrame:
    """Per service and zone: cleaned pickups, drop-offs and the net inflow.

    Each ride is emitted once as a pickup and once as a drop-off and the two
    are summed in one aggregate, so no join of pickups to drop-offs is needed.
    """
    df = trips_of(spark, tables_dir, trips)
    ends = df.select("service", F.explode(F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("do_location_id").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d"))
    )).alias("e")).select("service", "e.*").where(F.col("location_id").isNotNull())
    return (ends.groupBy("service", "location_id")
            .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs"))
            .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
            .orderBy("service", "location_id"))


def _borough_lookup(spark: SparkSession, tables_dir: str, role: str):
    return F.broadcast(read_zones(spark, tables_dir).select(
        F.col("LocationID").alias(f"{role}_location_id"), F.col("Borough").alias(f"borough_{role}")))


def _with_boroughs(spark: SparkSession, tables_dir: str, pairs: DataFrame) -> DataFrame:
    """Inner-join both zone ids to their boroughs from the broadcast zone lookup."""
    pu = _borough_lookup(spark, tables_dir, "pickup")
    do = _borough_lookup(spark, tables_dir, "dropoff")
    return (pairs.join(pu, pairs["pu_location_id"] == pu["pickup_location_id"], "inner")
            .join(do, pairs["do_location_id"] == do["dropoff_location_id"], "inner"))


def borough_flows_by_service(spark: SparkSession, tables_dir: str,
                             trips: DataFrame | None = None) -> DataFrame:
    """Cleaned rides per service and borough pair, with the pair's share of the service.

    The 265-row zone lookup is broadcast to the trip scan (inner joins drop
    rides with a NULL or unlisted zone), so the aggregate shuffles at most
    one partial count per task and borough pair.
    """
    df = _with_boroughs(spark, tables_dir, trips_of(spark, tables_dir, trips))
    flows = df.groupBy("service", "borough_pickup", "borough_dropoff").agg(
        F.count(F.lit(1)).alias("rides"))
    return share_of_total(flows, ["service"], "rides").orderBy(
        "service", F.desc("rides"), "borough_pickup", "borough_dropoff")


def borough_travel_time_by_hour(spark: SparkSession, tables_dir: str,
                                trips: DataFrame | None = None) -> DataFrame:
    """Per service, borough pair and pickup hour: rides, mean minutes and mean speed.

    Mean speed is total miles over total ride hours of the group.
    """
    df = _with_boroughs(spark, tables_dir, trips_of(spark, tables_dir, trips, (YELLOW, GREEN, HVFHV)))
    secs = duration_seconds("pickup_datetime", "dropoff_datetime")
    return (df.groupBy("service", "borough_pickup", "borough_dropoff", F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 (F.avg(secs) / 60).alias("mean_minutes"),
                 safe_ratio(F.sum("trip_distance"), F.sum(secs) / 3600).alias("mean_mph"))
            .orderBy("service", "borough_pickup", "borough_dropoff", "hour"))


def hourly_rides_with_weather(spark: SparkSession, tables_dir: str,
                              trips: DataFrame | None = None) -> DataFrame:
    """Cleaned rides per service and rounded pickup hour, next to that hour's weather."""
    df = trips_of(spark, tables_dir, trips)
    counts = df.groupBy("service", round_to_hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"))
    weather = hourly_weather_table(spark, tables_dir).select(
        "hour", "temperature_2m", "rain", "snowfall", "wind_speed_10m")
    return counts.join(weather, "hour", "left").select(
        "service", "hour", "rides", "temperature_2m", "rain", "snowfall", "wind_speed_10m"
    ).orderBy("service", "hour")


def holiday_demand_by_service(spark: SparkSession, tables_dir: str,
                              trips: DataFrame | None = None) -> DataFrame:
    """Mean cleaned rides per date on holidays and other days, per service, unrounded."""
    df = with_holiday(trips_of(spark, tables_dir, trips), "pickup_datetime", calendar(spark))
    per_date = df.groupBy("service", "is_holiday", F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("rides"))
    return per_date.groupBy("service", "is_holiday").agg(
        F.count(F.lit(1)).alias("days"), F.avg("rides").alias("mean_daily_rides")
    ).orderBy("service", "is_holiday")


# SQL statements of the same analytics over the unified cleaned trips, for checks.
_U = TYPED_TRIPS_SQL
_DURATION_SQL = "date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1000000.0"

RIDES_PER_MONTH_SQL = _U + """
SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS rides
FROM unified GROUP BY 1, 2 ORDER BY 1, 2"""

MARKET_SHARE_BY_MONTH_SQL = _U + """
SELECT month, yellow_rides, green_rides, fhv_rides, hvfhv_rides, total_rides,
       yellow_rides / greatest(total_rides, 1) * 100 AS yellow_pct,
       green_rides / greatest(total_rides, 1) * 100 AS green_pct,
       fhv_rides / greatest(total_rides, 1) * 100 AS fhv_pct,
       hvfhv_rides / greatest(total_rides, 1) * 100 AS hvfhv_pct
FROM (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
             count(*) FILTER (WHERE service = 'yellow') AS yellow_rides,
             count(*) FILTER (WHERE service = 'green') AS green_rides,
             count(*) FILTER (WHERE service = 'fhv') AS fhv_rides,
             count(*) FILTER (WHERE service = 'hvfhv') AS hvfhv_rides,
             count(*) AS total_rides
      FROM unified GROUP BY 1)
ORDER BY month"""

DAILY_RIDES_BY_SERVICE_SQL = _U + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date,
       count(*) FILTER (WHERE service = 'yellow') AS yellow_rides,
       count(*) FILTER (WHERE service = 'green') AS green_rides,
       count(*) FILTER (WHERE service = 'fhv') AS fhv_rides,
       count(*) FILTER (WHERE service = 'hvfhv') AS hvfhv_rides,
       count(*) AS total_rides
FROM unified GROUP BY 1 ORDER BY 1"""

DEMAND_BY_HOUR_SQL = _U + """
SELECT service, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY service) AS share
FROM unified GROUP BY 1, 2 ORDER BY 1, 2"""

DEMAND_BY_WEEKDAY_SQL = _U + """
SELECT service, CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS weekday, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY service) AS share
FROM unified GROUP BY 1, 2 ORDER BY 1, 2"""

DEMAND_BY_MONTH_SQL = _U + """
SELECT service, CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY service) AS share
FROM unified GROUP BY 1, 2 ORDER BY 1, 2"""

_TOP_ZONES_SQL = _U + """
SELECT t.service, CAST(t.rank AS INTEGER) AS rank, t.location_id, z.Zone AS zone, z.Borough AS borough,
       t.rides, t.share
FROM (SELECT service, {col} AS location_id, count(*) AS rides,
             count(*) / sum(count(*)) OVER (PARTITION BY service) AS share,
             row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, {col}) AS rank
      FROM unified WHERE {col} IS NOT NULL GROUP BY 1, 2) t
LEFT JOIN taxi_zones z ON z.LocationID = t.location_id
WHERE t.rank <= 10 ORDER BY 1, 2"""
TOP_PICKUP_ZONES_SQL = _TOP_ZONES_SQL.format(col="pu_location_id")
TOP_DROPOFF_ZONES_SQL = _TOP_ZONES_SQL.format(col="do_location_id")

TOP_ROUTES_SQL = _U + f"""
SELECT service, CAST(rank AS INTEGER) AS rank, pu_location_id, do_location_id, rides, mean_distance,
       mean_minutes, mean_fare, passengers, pu_location_id = do_location_id AS same_zone
FROM (SELECT service, pu_location_id, do_location_id, count(*) AS rides,
             avg(trip_distance) AS mean_distance, avg({_DURATION_SQL} / 60) AS mean_minutes,
             avg(fare_amount) AS mean_fare, sum(passenger_count) AS passengers,
             row_number() OVER (PARTITION BY service ORDER BY count(*) DESC, pu_location_id,
                                do_location_id) AS rank
      FROM unified WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
      GROUP BY 1, 2, 3)
WHERE rank <= 10 ORDER BY 1, 2"""

PASSENGER_DISTRIBUTION_SQL = _U + """
SELECT service, passenger_count, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY service) AS share
FROM unified WHERE service IN ('yellow', 'green') GROUP BY 1, 2 ORDER BY 1, 2"""

ZONE_FLOW_BALANCE_SQL = _U + """
SELECT service, location_id, sum(p) AS pickups, sum(d) AS dropoffs, sum(d) - sum(p) AS net_inflow
FROM (SELECT service, pu_location_id AS location_id, 1 AS p, 0 AS d FROM unified
      UNION ALL SELECT service, do_location_id, 0, 1 FROM unified)
WHERE location_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

BOROUGH_FLOWS_BY_SERVICE_SQL = _U + """
SELECT u.service, p.Borough AS borough_pickup, d.Borough AS borough_dropoff, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY u.service) AS share
FROM unified u JOIN taxi_zones p ON p.LocationID = u.pu_location_id
JOIN taxi_zones d ON d.LocationID = u.do_location_id
GROUP BY 1, 2, 3"""

BOROUGH_TRAVEL_TIME_BY_HOUR_SQL = _U + f"""
SELECT u.service, p.Borough AS borough_pickup, d.Borough AS borough_dropoff,
       CAST(hour(u.pickup_datetime) AS INTEGER) AS hour, count(*) AS rides,
       avg({_DURATION_SQL} / 60) AS mean_minutes,
       sum(u.trip_distance) / (sum({_DURATION_SQL}) / 3600) AS mean_mph
FROM unified u JOIN taxi_zones p ON p.LocationID = u.pu_location_id
JOIN taxi_zones d ON d.LocationID = u.do_location_id
WHERE u.service IN ('yellow', 'green', 'hvfhv')
GROUP BY 1, 2, 3, 4"""


def _round_hour_sql(ts: str) -> str:
    """Nearest hour with ties to the even hour, in SQL."""
    trunc = f"date_trunc('hour', {ts})"
    into = f"date_diff('microsecond', {trunc}, {ts})"
    return (f"(CASE WHEN {into} > 1800000000 OR ({into} = 1800000000 AND hour({ts}) % 2 = 1) "
            f"THEN {trunc} + INTERVAL 1 HOUR ELSE {trunc} END)")


HOURLY_RIDES_WITH_WEATHER_SQL = _U + f""",
weather AS (
  SELECT {_round_hour_sql('time')} AS hour,
         avg(CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END) AS temperature_2m,
         avg(CASE WHEN isnan(rain) THEN NULL ELSE rain END) AS rain,
         avg(CASE WHEN isnan(snowfall) THEN NULL ELSE snowfall END) AS snowfall,
         avg(CASE WHEN isnan(wind_speed_10m) THEN NULL ELSE wind_speed_10m END) AS wind_speed_10m
  FROM weather_hourly GROUP BY 1
)
SELECT c.service, c.hour, c.rides, w.temperature_2m, w.rain, w.snowfall, w.wind_speed_10m
FROM (SELECT service, {_round_hour_sql('pickup_datetime')} AS hour, count(*) AS rides
      FROM unified GROUP BY 1, 2) c
LEFT JOIN weather w ON w.hour = c.hour
ORDER BY 1, 2"""
