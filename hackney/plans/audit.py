"""Audit jobs: how much of the raw data is bad, where and why.

Audit rules differ slightly from cleaning rules: ten or more passengers is
not a problem here, and high-volume rides are audited from 2021 only.
Every count is one conditional aggregate over a single scan, so the
problem rows and the totals never need a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.numeric import safe_ratio
from hackney.functions.time import month_start
from hackney.plans.cleaning import TYPED_TRIPS_SQL
from hackney.operators.quality import audit_scope, any_rule, broken_rules, in_years, ordered, rule
from hackney.session import new_output_dir
from hackney.sources.tables import read_table
from hackney.sources.files import read_back, write_partitioned
from hackney.sources.trips import (DOUBLE, INT, SERVICES, STRING, TS, Service, read_service,
                                   schema)
from pyspark.sql.types import ArrayType, StructField, StructType, StringType


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_quality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and audit year: problem rows, all rows and their ratio.

    Years without problems are reported with 0, because the totals and the
    problem counts come from the same aggregate.
    """
    frames = []
    for s in SERVICES:
        df = audit_scope(read_service(spark, tables_dir, s), s)
        frames.append(df.groupBy("year").agg(
            F.count_if(any_rule(s, s.audit_rules)).alias("problem_rows"),
            F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(s.name).alias("service"), "year", "problem_rows", "total_rows"))
    return _union(frames).select(
        "service", F.col("year").cast("int").alias("year"), "problem_rows", "total_rows",
        safe_ratio(F.col("problem_rows"), F.col("total_rows")).alias("ratio"))


FLAGGED_SCHEMA = StructType(schema(
    ("service", STRING), ("year", INT), ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("pu_location_id", INT), ("do_location_id", INT), ("trip_distance", DOUBLE),
    ("fare_amount", DOUBLE), ("passenger_count", DOUBLE)).fields
    + [StructField("broken_rules", ArrayType(StringType(), True), True)])


def flagged_rows(spark: SparkSession, tables_dir: str, service: Service) -> DataFrame:
    """Audited rows of one service that break a rule, with the rule names."""
    df = audit_scope(read_service(spark, tables_dir, service), service)

    def pick(col: str | None, name: str, dtype: str) -> F.Column:
        return (F.col(col) if col else F.lit(None)).cast(dtype).alias(name)

    return (df.where(any_rule(service, service.audit_rules))
            .select(F.lit(service.name).alias("service"), F.col("year").cast("int").alias("year"),
                    pick(service.pickup, "pickup_datetime", "timestamp_ntz"),
                    pick(service.dropoff, "dropoff_datetime", "timestamp_ntz"),
                    pick(service.pu, "pu_location_id", "int"),
                    pick(service.do, "do_location_id", "int"),
                    pick(service.distance, "trip_distance", "double"),
                    pick(service.fare, "fare_amount", "double"),
                    pick(service.passengers, "passenger_count", "double"),
                    broken_rules(service, service.audit_rules).alias("broken_rules")))


def flag_problem_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every audited row that breaks a rule, written as a quarantine table."""
    df = _union([flagged_rows(spark, tables_dir, s) for s in SERVICES])
    path = out_dir or new_output_dir(spark, "problem_rows")
    write_partitioned(df, path, ("service",))
    return read_back(spark, path, FLAGGED_SCHEMA)


def quality_by_month_and_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, pickup month and applicable rule: broken rows next to the month total.

    One aggregate per service counts every rule at once; the counts are then
    unpivoted into one row per rule.
    """
    frames = []
    for s in SERVICES:
        names = ordered(s.audit_rules)
        df = audit_scope(read_service(spark, tables_dir, s), s)
        agg = df.groupBy(month_start(s.pickup).alias("month")).agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(rule(s, n)).alias(n) for n in names])
        long = agg.unpivot(["month", "total_rows"], list(names), "rule", "broken_rows")
        frames.append(long.select(F.lit(s.name).alias("service"), "month", "rule",
                                  "broken_rows", "total_rows"))
    return _union(frames).select(
        "service", "month", "rule", "broken_rows", "total_rows",
        safe_ratio(F.col("broken_rows"), F.col("total_rows")).alias("share"))


def out_of_range_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per service and pickup year outside the collection period."""
    frames = []
    for s in SERVICES:
        # A timestamp range, so the scans skip row groups without stray pickups.
        frames.append(read_service(spark, tables_dir, s).where(~in_years(s, s.period, keep_null=False))
                      .groupBy("year").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(s.name).alias("service"), "year", "rows"))
    return _union(frames).select("service", F.col("year").cast("int").alias("year"), "rows")


def repeated_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per service and pickup year, and how many repeat another record of their table exactly.

    Rows are grouped on all their columns: NULL equals NULL, NaN equals NaN
    and 0.0 equals -0.0.  Copies combine within each task before the shuffle,
    so a record delivered very often stays cheap.
    """
    frames = []
    for s in SERVICES:
        for table, _ in s.layouts:
            raw = read_table(spark, tables_dir, table)
            copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
            frames.append(copies.groupBy(F.year(s.pickup).alias("year")).agg(
                F.sum("_copies").alias("total_rows"), F.sum(F.col("_copies") - 1).alias("surplus_rows"))
                .withColumn("service", F.lit(s.name)))
    return _union(frames).groupBy("service", "year").agg(
        F.sum("total_rows").alias("total_rows"), F.sum("surplus_rows").alias("surplus_rows")).withColumn(
        "surplus_share", safe_ratio(F.col("surplus_rows"), F.col("total_rows")))


REPEATED_TRIP_RECORDS_SQL = """
WITH counted AS (
  SELECT 'yellow' AS service, year(tpep_pickup_datetime) AS year, 1 AS delivered, 0 AS different FROM yellow_trips
  UNION ALL SELECT 'yellow', year(tpep_pickup_datetime), 0, 1 FROM (SELECT DISTINCT * FROM yellow_trips)
  UNION ALL SELECT 'yellow', year(tpep_pickup_datetime), 1, 0 FROM yellow_trips_legacy
  UNION ALL SELECT 'yellow', year(tpep_pickup_datetime), 0, 1 FROM (SELECT DISTINCT * FROM yellow_trips_legacy)
  UNION ALL SELECT 'green', year(lpep_pickup_datetime), 1, 0 FROM green_trips
  UNION ALL SELECT 'green', year(lpep_pickup_datetime), 0, 1 FROM (SELECT DISTINCT * FROM green_trips)
  UNION ALL SELECT 'fhv', year(pickup_datetime), 1, 0 FROM fhv_trips
  UNION ALL SELECT 'fhv', year(pickup_datetime), 0, 1 FROM (SELECT DISTINCT * FROM fhv_trips)
  UNION ALL SELECT 'hvfhv', year(pickup_datetime), 1, 0 FROM hvfhv_trips
  UNION ALL SELECT 'hvfhv', year(pickup_datetime), 0, 1 FROM (SELECT DISTINCT * FROM hvfhv_trips))
SELECT service, CAST(year AS INTEGER) AS year, CAST(sum(delivered) AS BIGINT) AS total_rows,
       CAST(sum(delivered) - sum(different) AS BIGINT) AS surplus_rows,
       (sum(delivered) - sum(different)) / sum(delivered) AS surplus_share
FROM counted GROUP BY 1, 2"""


def dataset_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, stored bytes and pickup range of the raw trip data per service.

    Rows and the pickup range are aggregated per input file first, using
    the scan's file metadata; the per-file sizes are then summed, so each
    file's size counts once no matter how many splits read it.
    """
    frames = []
    for s in SERVICES:
        scans = [read_table(spark, tables_dir, table, layout).select(
                     F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("file_size"),
                     F.col(s.pickup).alias("pickup"))
                 for table, layout in s.layouts]
        per_file = (_union(scans).groupBy("file_path", "file_size")
                    .agg(F.count(F.lit(1)).alias("rows"), F.min("pickup").alias("first_pickup"),
                         F.max("pickup").alias("last_pickup")))
        frames.append(per_file.agg(
            F.sum("rows").cast("long").alias("rows"), F.sum("file_size").cast("long").alias("bytes"),
            F.min("first_pickup").alias("first_pickup"), F.max("last_pickup").alias("last_pickup"))
            .select(F.lit(s.name).alias("service"), "rows", "bytes", "first_pickup", "last_pickup"))
    return _union(frames)


# SQL statements of the audit jobs, for checks against an independent engine.
_TAXI_RULES_SQL = {
    "zero_duration": "{p} = {d}", "negative_duration": "{p} > {d}",
    "distance_nonpositive": "{dist} <= 0", "distance_over_100": "{dist} > 100",
    "no_passengers": "passenger_count = 0", "trip_time_nonpositive": "trip_time <= 0",
    "fare_nonpositive": "{fare} <= 0", "fare_over_350": "{fare} > 350",
}
_AUDIT_SERVICES_SQL = (
    ("yellow", "yellow_typed", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance",
     "fare_amount", "passenger_count", "PULocationID", "DOLocationID", 2012, 2024,
     ("zero_duration", "negative_duration", "distance_nonpositive", "distance_over_100",
      "no_passengers", "fare_nonpositive", "fare_over_350")),
    ("green", "green_typed", "lpep_pickup_datetime", "lpep_dropoff_datetime", "trip_distance",
     "fare_amount", "passenger_count", "PULocationID", "DOLocationID", 2014, 2024,
     ("zero_duration", "negative_duration", "distance_nonpositive", "distance_over_100",
      "no_passengers", "fare_nonpositive", "fare_over_350")),
    ("fhv", "fhv_typed", "pickup_datetime", "dropOff_datetime", "NULL", "NULL", "NULL",
     "PUlocationID", "DOlocationID", 2015, 2024, ("zero_duration", "negative_duration")),
    ("hvfhv", "hvfhv_typed", "pickup_datetime", "dropoff_datetime", "trip_miles",
     "base_passenger_fare", "NULL", "PULocationID", "DOLocationID", 2021, 2024,
     ("zero_duration", "negative_duration", "distance_nonpositive", "distance_over_100",
      "trip_time_nonpositive", "fare_nonpositive", "fare_over_350")),
)


def _rule_sql(name: str, p: str, d: str, dist: str, fare: str) -> str:
    return "coalesce(" + _TAXI_RULES_SQL[name].format(p=p, d=d, dist=dist, fare=fare) + ", false)"


def _audit_rows_sql() -> str:
    parts = []
    for (svc, table, p, d, dist, fare, pas, pu, do, lo, hi, names) in _AUDIT_SERVICES_SQL:
        flags = ", ".join(f"{_rule_sql(n, p, d, dist, fare)} AS {n}" for n in names)
        missing = ", ".join(f"false AS {n}" for n in _TAXI_RULES_SQL if n not in names)
        parts.append(
            f"SELECT '{svc}' AS service, year, {p} AS pickup_datetime, {d} AS dropoff_datetime, "
            f"{pu} AS pu_location_id, {do} AS do_location_id, CAST({dist} AS DOUBLE) AS trip_distance, "
            f"CAST({fare} AS DOUBLE) AS fare_amount, CAST({pas} AS DOUBLE) AS passenger_count, "
            f"{flags}{', ' + missing if missing else ''} "
            f"FROM {table} WHERE year BETWEEN {lo} AND {hi}")
    return "\n  UNION ALL BY NAME ".join(parts)


_RULE_NAMES_SQL = ("zero_duration", "negative_duration", "distance_nonpositive",
                   "distance_over_100", "no_passengers", "trip_time_nonpositive",
                   "fare_nonpositive", "fare_over_350")
_ANY_RULE_SQL = " OR ".join(_RULE_NAMES_SQL)
AUDIT_ROWS_SQL = TYPED_TRIPS_SQL + ",\naudit_rows AS (\n  " + _audit_rows_sql() + "\n)\n"

AUDIT_QUALITY_BY_YEAR_SQL = AUDIT_ROWS_SQL + f"""
SELECT service, year, count(*) FILTER (WHERE {_ANY_RULE_SQL}) AS problem_rows, count(*) AS total_rows,
       count(*) FILTER (WHERE {_ANY_RULE_SQL}) / count(*) AS ratio
FROM audit_rows GROUP BY 1, 2"""

FLAG_PROBLEM_ROWS_SQL = AUDIT_ROWS_SQL + """
SELECT service, year, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, fare_amount, passenger_count,
       list_filter([""" + ", ".join(f"CASE WHEN {n} THEN '{n}' END" for n in _RULE_NAMES_SQL) + \
    f"""], lambda x: x IS NOT NULL) AS broken_rules
FROM audit_rows WHERE {_ANY_RULE_SQL}"""

_SERVICE_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{svc}' AS service, '{n}' AS rule" for (svc, *_, names) in _AUDIT_SERVICES_SQL
    for n in names)

QUALITY_BY_MONTH_AND_RULE_SQL = AUDIT_ROWS_SQL + f""",
months AS (
  SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS total_rows,
""" + ",\n".join(f"    count(*) FILTER (WHERE {n}) AS {n}" for n in _RULE_NAMES_SQL) + f"""
  FROM audit_rows GROUP BY 1, 2
),
long AS (UNPIVOT months ON {', '.join(_RULE_NAMES_SQL)} INTO NAME rule VALUE broken_rows)
SELECT l.service, l.month, l.rule, l.broken_rows, l.total_rows, l.broken_rows / l.total_rows AS share
FROM long l JOIN ({_SERVICE_RULES_SQL}) r ON r.service = l.service AND r.rule = l.rule"""

OUT_OF_RANGE_YEARS_SQL = TYPED_TRIPS_SQL + """
SELECT 'yellow' AS service, year, count(*) AS rows FROM yellow_typed
WHERE year NOT BETWEEN 2012 AND 2024 GROUP BY 1, 2
UNION ALL SELECT 'green', year, count(*) FROM green_typed WHERE year NOT BETWEEN 2014 AND 2024 GROUP BY 1, 2
UNION ALL SELECT 'fhv', year, count(*) FROM fhv_typed WHERE year NOT BETWEEN 2015 AND 2024 GROUP BY 1, 2
UNION ALL SELECT 'hvfhv', year, count(*) FROM hvfhv_typed WHERE year NOT BETWEEN 2019 AND 2024 GROUP BY 1, 2"""
