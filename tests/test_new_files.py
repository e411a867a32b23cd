"""Jobs that continue where they stopped, and results that SQL can't state."""

import json
import os
import shutil
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hackney.plans import borough_demand, formats, ingest, replay, weather
from hackney.streaming import monthly
from hackney.streaming.messages import MESSAGE_SCHEMA, decode
from hackney.streaming.state import BatchStore
from oracle import assert_same_rows

TRIPS = ("yellow_trips", "yellow_trips_legacy", "green_trips", "fhv_trips", "hvfhv_trips")


def test_monthly_summary_counts_each_arriving_file_once(spark, small, tmp_path, monkeypatch):
    tables, state = tmp_path / "tables", str(tmp_path / "state")
    for name in TRIPS:
        whole, folder = pq.read_table(f"{small}/{name}.parquet"), tables / f"{name}.parquet"
        folder.mkdir(parents=True)
        pq.write_table(whole.slice(0, len(whole) // 3), folder / "first.parquet")
    monthly.refresh_monthly_summary(spark, str(tables), state)
    for name in TRIPS:
        whole = pq.read_table(f"{small}/{name}.parquet")
        pq.write_table(whole.slice(len(whole) // 3), tables / f"{name}.parquet" / "second.parquet")

    # Stop after the summary is stored but before the stream notes the batch as done.
    commit = BatchStore.commit

    def stop_after_commit(self, *args, **kwargs):
        commit(self, *args, **kwargs)
        raise OSError("stopped")

    monkeypatch.setattr(BatchStore, "commit", stop_after_commit)
    with pytest.raises(Exception, match="stopped"):
        monthly.refresh_monthly_summary(spark, str(tables), state)
    monkeypatch.undo()
    for _ in range(2):
        assert_same_rows(monthly.refresh_monthly_summary(spark, str(tables), state), small, monthly.MONTHLY_SUMMARY_SQL)


def test_yellow_messages_decode_to_the_rides_of_the_year(spark, odd, tmp_path):
    out = str(tmp_path / "messages")
    sent = replay.publish_yellow_trip_messages(spark, odd, out, page_rows=50, pages_per_job=3)
    rides = ingest.partition_yellow_by_year(spark, odd, str(tmp_path / "rides")).where("year = 2021")
    assert [r.seq for r in sent.select("seq").collect()] == list(range(rides.count()))
    log = sent.select(F.lit("trips-yellow").alias("topic"), F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                      F.lit("2021-01-01").cast("timestamp_ntz").alias("timestamp"), F.lit(None).cast("string").alias("key"), "value")
    back = decode(log.select(*MESSAGE_SCHEMA.fieldNames()))
    assert back.where("NOT is_valid").count() == 0
    got = back.select("pickup_datetime", "pu_location_id", "do_location_id", "trip_distance", "fare_amount",
                      F.col("passenger_count").cast("double"), F.col("payment_type").cast("long"))
    second = F.date_trunc("second", "tpep_pickup_datetime").cast("timestamp_ntz")
    expected = rides.select(second, "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "passenger_count", "payment_type")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert all(len(json.loads(r.value)) == 8 for r in sent.collect())
    assert replay.publish_yellow_trip_messages(spark, odd, out, page_rows=50).exceptAll(sent).count() == 0


def test_csv_and_parquet_copies_answer_alike(spark, odd, tmp_path):
    rows = formats.compare_csv_and_parquet(spark, odd, str(tmp_path / "copies")).collect()
    answers = {name: {(r.query, r.borough_pickup, r.borough_dropoff, r.hour): r.value for r in rows if r.format == name}
               for name in ("csv", "parquet")}
    assert answers["csv"].keys() == answers["parquet"].keys() and len(answers["csv"]) * 2 == len(rows)
    assert all(v == pytest.approx(answers["parquet"][k], rel=1e-12) for k, v in answers["csv"].items())
    count = "SELECT count(*) FROM enriched_trips_{} WHERE borough_pickup IS NULL"
    assert spark.sql(count.format("csv")).first()[0] == spark.sql(count.format("parquet")).first()[0] > 0


def test_csv_keeps_null_empty_and_literal_text_apart(spark, tmp_path):
    # Made-up borough names for this test.
    names = spark.createDataFrame([(1, None), (2, ""), (3, "N/A"), (4, " a,\"b\" ")], "id int, borough string")
    back = formats.read_csv(spark, formats.write_csv(names, str(tmp_path / "names")), names.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, names.collect()))


def test_holidays_span_the_years_of_all_trips(spark, odd):
    rows = weather.trip_holidays(spark, odd).collect()
    days = [r.holiday_date for r in rows]
    assert len(set(days)) == len(days) and days == sorted(days)
    for year in range(days[0].year, days[-1].year + 1):
        in_year = {r.holiday_date: r.is_observed for r in rows if r.holiday_date.year == year}
        assert sum(not observed for observed in in_year.values()) == (11 if year >= 2021 else 10)
        new_year = date(year + 1, 1, 1)
        assert in_year.get(new_year - timedelta(days=1)) == (True if new_year.weekday() == 5 else None)


def test_forecast_beats_last_years_average_without_seeing_the_year(spark, small, tmp_path):
    forecast = borough_demand.forecast_borough_demand(spark, small).cache()
    assert forecast.count() == 8784 * spark.read.parquet(f"{small}/taxi_zones.parquet").select("Borough").distinct().count()
    assert forecast.where("predicted_rides IS NULL OR isnan(predicted_rides) OR predicted_rides < 0").count() == 0
    key = [F.weekday("hour").alias("weekday"), F.hour("hour").alias("clock")]
    counts = borough_demand.rides_by_borough(spark, small, borough_demand.hour_start("pickup_datetime"), "hour")
    weeks = {d: sum((date(2023, 1, 1) + timedelta(days=i)).weekday() == d for i in range(365)) for d in range(7)}
    usual = {(r.borough, r.weekday, r.clock): r.rides / weeks[r.weekday]
             for r in counts.where("year(hour) = 2023").groupBy("borough", *key).agg(F.sum("rides").alias("rides")).collect()}
    rows = forecast.select("borough", "rides", "predicted_rides", *key).collect()
    error = sum((r.rides - r.predicted_rides) ** 2 for r in rows)
    assert error < sum((r.rides - usual.get((r.borough, r.weekday, r.clock), 0)) ** 2 for r in rows)

    # Without the rides of the forecast year, nothing about the forecast changes.
    tables = tmp_path / "tables"
    tables.mkdir()
    for file in os.listdir(small):
        shutil.copyfile(os.path.join(small, file), tables / file)
    for name, pickup in zip(TRIPS, ("tpep_pickup_datetime", "tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime", "pickup_datetime")):
        table = pq.read_table(f"{small}/{name}.parquet")
        pq.write_table(table.filter([t.year != 2024 for t in table[pickup].to_pylist()]), tables / f"{name}.parquet")
    blind = {(r.borough, r.hour): r for r in borough_demand.forecast_borough_demand(spark, str(tables)).collect()}
    assert all(r.rides == 0 for r in blind.values())
    for r in forecast.collect():
        assert r.predicted_rides == pytest.approx(blind[r.borough, r.hour].predicted_rides, abs=1e-9)
