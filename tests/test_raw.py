"""Deliveries in other layouts than Parquet, snapshot exports and SQL views."""

from datetime import datetime

from hackney.plans.weather import hourly_weather_table
from hackney.sources.dimensions import read_weather_downloads
from hackney.sources.raw import read_snapshot_files, register_views
from hackney.sources.trips import FHV, GREEN, read_service

HEADER = "time,temperature_2m (°C),rain (mm),snowfall (cm),snow_depth (m),wind_speed_10m (km/h),wind_gusts_10m (km/h)\n"


def test_weather_downloads_name_their_places(spark, tmp_path):
    # Made-up downloads: one with further values in its preamble, one of another place with its columns in another order.
    folder = tmp_path / "weather_hourly.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("latitude,longitude,elevation\n40.7,-73.9,51.0\n\n" + HEADER
                                  + "2024-01-01T00:00,3.1,0.0,0.00,0.00,10.2,20.5\n2024-01-01T01:00,2.9,0.5,,0.00,9.8,19.0\n")
    (folder / "b.csv").write_text("latitude,longitude\r\n1.5,2.5\r\n\r\ntime,rain (mm),temperature_2m (°C)\r\n2024-01-01T02:00:30.5,7.0,8.0")
    (folder / "c.csv").write_text("")
    rows = read_weather_downloads(spark, str(folder)).orderBy("time").collect()
    assert [r.time for r in rows] == [datetime(2024, 1, 1, 0), datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 2, 0, 30, 500000)]
    assert [(r.latitude, r.longitude) for r in rows] == [(40.7, -73.9), (40.7, -73.9), (1.5, 2.5)]
    assert rows[1].rain == 0.5 and rows[1].snowfall is None
    assert (rows[2].rain, rows[2].temperature_2m, rows[2].snow_depth) == (7.0, 8.0, None)
    # The other weather jobs take the downloads in place of the table.
    assert hourly_weather_table(spark, str(tmp_path)).count() == 3
    assert register_views(spark, str(tmp_path)) == ["weather_hourly"]


def test_trips_delivered_as_csv(spark, tmp_path):
    # Made-up files with their columns in different orders.
    folder = tmp_path / "fhv_trips.csv"
    folder.mkdir()
    (folder / "a 1.csv").write_text('dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag\n'
                                    '"B1, ""x""\nB2",2024-01-01 10:00:00,2024-01-01 10:05:00.25,7,8.0,1\n')
    (folder / "b.csv").write_text("SR_Flag,DOlocationID,pulocationid,dropOff_datetime,pickup_datetime,dispatching_base_num\n"
                                  ",9,5,,2023-01-01 00:00:00,B3\n1.0,,5,,2022-01-01 00:00:00,\n")
    (folder / "c.csv").write_text("")
    rows = read_service(spark, str(tmp_path), FHV).orderBy("pickup_datetime").collect()
    assert [tuple(r) for r in rows] == [
        (None, datetime(2022, 1, 1), None, None, None, 1, 2022),
        ("B3", datetime(2023, 1, 1), None, None, 9, None, 2023),
        ('B1, "x"\nB2', datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 10, 5, 0, 250000), 7, 8, 1, 2024)]
    (tmp_path / "green_trips.csv").write_text("lpep_pickup_datetime,fare_amount\n2024-01-01 10:00:00,NaN\n")
    assert read_service(spark, str(tmp_path), GREEN).select("fare_amount", "year").first() == (None, 2024)
    assert set(register_views(spark, str(tmp_path))) == {"fhv_trips", "green_trips"}


def test_snapshot_files(spark, tmp_path):
    # Made-up snapshots for this test.
    for written, line in (("20240101T000010", "812.5,\t301.25\n"), ("20240101T000020", "820.0,\tNaN\n")):
        folder = tmp_path / "snaps" / "key=132" / "metric=trip_time" / f"written={written}"
        folder.mkdir(parents=True)
        (folder / "part-0.txt").write_text(line)
    rows = read_snapshot_files(spark, str(tmp_path / "snaps")).collect()
    assert [(r.key, r.metric, r.line_no, r.mean, r.std) for r in rows] == [("132", "trip_time", 0, 812.5, 301.25),
                                                                          ("132", "trip_time", 1, 820.0, None)]


def test_register_views(spark, small):
    names = register_views(spark, small)
    assert "yellow_trips" in names
    n = spark.sql("SELECT count(*) FROM yellow_trips WHERE trip_distance > 0").first()[0]
    assert n > 0
