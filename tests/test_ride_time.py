"""The forecast of ride times: its error, and what it may not look at."""

import pytest
from pyspark.sql import functions as F

from hackney.plans import ride_time
from hackney.plans.cleaning import UNIFIED_TRIPS_SQL
from oracle import duckdb_rows

# Mean error of the median ride with the same boroughs and pickup hour, or of all rides where there is none.
PLAIN_ERROR_SQL = f"""
WITH zones AS (SELECT LocationID, min(Borough) AS borough FROM taxi_zones GROUP BY 1),
rides AS (
  SELECT u.*, coalesce(p.borough, '') AS pb, coalesce(d.borough, '') AS db, hour(pickup_datetime) AS h,
         epoch(dropoff_datetime - pickup_datetime) / 60 AS minutes
  FROM ({UNIFIED_TRIPS_SQL}) u LEFT JOIN zones p ON p.LocationID = pu_location_id LEFT JOIN zones d ON d.LocationID = do_location_id
  WHERE dropoff_datetime IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
past AS (SELECT * FROM rides WHERE dropoff_datetime < TIMESTAMP '2024-01-01'),
usual AS (SELECT pb, db, h, median(minutes) AS m FROM past GROUP BY ALL)
SELECT count(*) AS n, avg(abs(minutes - coalesce(m, (SELECT median(minutes) FROM past)))) AS error
FROM rides LEFT JOIN usual USING (pb, db, h) WHERE year = 2024"""


@pytest.mark.parametrize("tables", ["small", "medium", "odd"])
def test_forecast_beats_the_plain_median(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = ride_time.predict_trip_minutes(spark, folder).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("minutes") - F.col("predicted_minutes"))).alias("error"),
        F.expr("count_if(predicted_minutes IS NULL OR isnan(predicted_minutes) OR predicted_minutes < 0)").alias("bad")).first()
    (n, error), = duckdb_rows(folder, PLAIN_ERROR_SQL)[1]
    assert found.n == n > 0 and found.bad == 0
    assert found.error < error


def test_finer_groups_count_by_their_rides(spark):
    columns = "service string, pu_borough string, do_borough string, pu_location_id int, do_location_id int, hour int"
    kinds = spark.createDataFrame([("a", "x", "x", 1, 1, 8), ("b", "x", "x", 1, 1, 8)], columns)
    past = spark.createDataFrame([("a", "x", "x", 1, 1, 8, 10.0)] * 300 + [("c", "x", "x", 1, 1, 8, 20.0)] * 900, columns + ", minutes double")
    found = {r.service: r.predicted_minutes for r in ride_time.expected_minutes(past, kinds).collect()}
    # Each of the four steps halves the distance from the median of all rides to that of the service's own.
    assert found == {"a": 10 + 10 / 2**4, "b": 20.0}
    assert {r.predicted_minutes for r in ride_time.expected_minutes(past.limit(0), kinds).collect()} == {0.0}
