"""Laws of the writing jobs: row counts, partitions, resumable pages, incremental conversion."""

import json
import math
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hackney.plans import clustering, enrichment, formats, geography, ingest, replay
from hackney.plans.cleaning import clean_yellow_trips, unify_trip_services
from hackney.sources import trips
from hackney.sources.trips import YELLOW, read_service


def test_partition_by_year_keeps_every_row(spark, odd, tmp_path):
    out = str(tmp_path / "yellow")
    df = ingest.partition_yellow_by_year(spark, odd, out)
    raw = read_service(spark, odd, YELLOW)
    assert df.count() == raw.count()
    by_year = {r.year: r["count"] for r in df.groupBy("year").count().collect()}
    assert by_year == {r.year: r["count"] for r in raw.groupBy("year").count().collect()}
    [version] = os.listdir(out)
    years = sorted(int(d.split("=")[1]) for d in os.listdir(os.path.join(out, version)) if d.startswith("year="))
    assert years == sorted(y for y in by_year if y is not None)
    assert df.where(F.year("tpep_pickup_datetime") != F.col("year")).count() == 0


def test_clean_rows_satisfy_every_rule(spark, odd, tmp_path):
    df = clean_yellow_trips(spark, odd, str(tmp_path / "clean"))
    bad = df.where((F.col("tpep_pickup_datetime") >= F.col("tpep_dropoff_datetime"))
                   | (F.col("trip_distance") <= 0) | (F.col("trip_distance") > 100)
                   | (F.col("passenger_count") == 0) | (F.col("passenger_count") >= 10)
                   | (F.col("fare_amount") <= 0) | (F.col("fare_amount") > 350)
                   | (F.col("year") < 2012) | (F.col("year") > 2024))
    assert bad.count() == 0
    assert df.where(F.col("passenger_count").isNull()).count() > 0


def test_unified_counts_equal_clean_jobs(spark, small, tmp_path):
    u = unify_trip_services(spark, small, str(tmp_path / "u"))
    assert u.where(F.col("service") == "yellow").count() == clean_yellow_trips(spark, small, str(tmp_path / "c")).count()
    assert {d for d in os.listdir(tmp_path / "u") if d.startswith("service=")} == {
        "service=yellow", "service=green", "service=fhv", "service=hvfhv"}


def test_zone_features_zero_filled_csv(spark, small, tmp_path):
    out = str(tmp_path / "zf")
    df = geography.build_zone_features(spark, small, out)
    csvs = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(csvs) == 1
    assert df.count() == pq.read_metadata(f"{small}/zone_shapes.parquet").num_rows
    assert df.where(F.col("number_of_schools").isNull() | F.col("number_of_pois").isNull()).count() == 0


def test_enrichment_keeps_row_count(spark, odd, tmp_path):
    df = enrichment.enrich_yellow_trips(spark, odd, str(tmp_path / "e"))
    assert df.count() == pq.read_metadata(f"{odd}/yellow_trips.parquet").num_rows
    assert "airport_fee" in df.columns and "pickup_hour" not in df.columns


def test_top_borough_pairs_equal_full_enrichment(spark, small):
    enriched = enrichment.enriched_yellow(spark, small)
    full = (enriched.groupBy("borough_pickup", "borough_dropoff").count()
            .orderBy(F.desc("count"), F.asc_nulls_last("borough_pickup"), F.asc_nulls_last("borough_dropoff"))
            .limit(10).collect())
    got = enrichment.top_borough_pairs(spark, small).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in full]


def test_kmeans_is_a_fixed_point(spark, small):
    rows = clustering.kmeans_trip_clusters(spark, small).collect()
    assert len(rows) == 8 and all(r.size > 0 for r in rows)
    from hackney.operators.kmeans import lloyd_step
    from hackney.plans.cleaning import cleaned
    pts = cleaned(spark, small, YELLOW).select(*clustering.FEATURES).dropna()
    centres = [[r.center_distance, r.center_fare, r.center_passengers] for r in rows]
    new, sizes = lloyd_step(pts, clustering.FEATURES, centres)
    assert sizes == [r.size for r in rows] and sum(sizes) == pts.count()
    for a, b in zip(new, centres):
        assert all(math.isclose(x, y, rel_tol=1e-6) for x, y in zip(a, b))


def test_trip_messages_are_numbered_and_resume(spark, small, tmp_path):
    out = str(tmp_path / "msgs")
    first = replay.publish_trip_messages(spark, small, out, page_rows=100).collect()
    assert [r.seq for r in first] == list(range(len(first)))
    assert len(first) == replay.combined_trips(spark, small).count()
    values = [json.loads(r.value) for r in first]
    keys = [(v["pickup_datetime"], v["dropoff_datetime"], v["PULocationID"]) for v in values]
    assert keys == sorted(keys)
    assert [tuple(r) for r in replay.publish_trip_messages(spark, small, out, page_rows=100).collect()] == [tuple(r) for r in first]


def test_trip_messages_resume_after_a_stop_with_another_job_size(spark, small, tmp_path, monkeypatch):
    out, first = str(tmp_path / "msgs"), replay.publish_trip_messages(spark, small, str(tmp_path / "whole"), page_rows=10).collect()
    writer, calls = type(spark.range(1).write), []
    write = writer.json

    def stop_in_third_group(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if "/pages/" in path:
            calls.append(path)
            if len(calls) == 3:
                os.remove(os.path.join(path, "_SUCCESS"))
                raise KeyboardInterrupt

    monkeypatch.setattr(writer, "json", stop_in_third_group)
    with pytest.raises(KeyboardInterrupt):
        replay.publish_trip_messages(spark, small, out, page_rows=10, pages_per_job=2)
    monkeypatch.undo()
    again = replay.publish_trip_messages(spark, small, out, page_rows=10, pages_per_job=5).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in first]


@pytest.mark.parametrize("job, service", [(ingest.partition_yellow_by_year, trips.YELLOW), (ingest.partition_green_by_year, trips.GREEN),
                                          (ingest.partition_fhv_by_year, trips.FHV), (ingest.partition_hvfhv_by_year, trips.HVFHV)])
def test_partitioning_again_returns_exactly_the_input_rows(spark, small, tmp_path, job, service):
    source = trips.read_service(spark, small, service)
    for _ in range(2):
        written = job(spark, small, str(tmp_path / "out"))
        expected = source.select(*written.columns)
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_convert_new_files_only_converts_new_ones(spark, small, tmp_path):
    tables = tmp_path / "tables"
    folder = tables / "yellow_trips.parquet"
    folder.mkdir(parents=True)
    shutil.copy(f"{small}/yellow_trips.parquet", folder / "a.parquet")
    state, out = str(tmp_path / "state"), str(tmp_path / "csv")
    n = pq.read_metadata(f"{small}/yellow_trips.parquet").num_rows
    assert formats.convert_new_files(spark, str(tables), out, state).count() == n
    assert formats.convert_new_files(spark, str(tables), out, state).count() == n
    shutil.copy(f"{small}/yellow_trips.parquet", folder / "b.parquet")
    back = formats.convert_new_files(spark, str(tables), out, state)
    assert back.count() == 2 * n
    src = spark.read.parquet(str(folder))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_format_footprint_reads_back_every_row(spark, medium, tmp_path):
    rows = formats.format_footprint(spark, medium, out_dir=str(tmp_path / "f")).collect()
    n = spark.read.parquet(f"{medium}/green_trips.parquet").where(F.year("lpep_pickup_datetime") == 2024).count()
    assert {r.format for r in rows} == {"csv", "csv_gzip", "parquet", "orc"}
    assert all(r.rows_read_back == n for r in rows)
    assert [r.bytes for r in rows] == sorted((r.bytes for r in rows), reverse=True)


def test_demand_from_written_unified_table(spark, small, tmp_path):
    from hackney.plans import demand
    written = unify_trip_services(spark, small, str(tmp_path / "u"))
    for query in (demand.top_routes, demand.passenger_distribution, demand.borough_travel_time_by_hour):
        a = sorted(map(tuple, query(spark, small).collect()), key=lambda r: repr(r[:4]))
        b = sorted(map(tuple, query(spark, small, trips=written).collect()), key=lambda r: repr(r[:4]))
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                assert u == v or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12))


def test_enrichment_csv_variant_round_trips(spark, small, tmp_path):
    out = tmp_path / "csv_enriched"
    df = enrichment.enrich_yellow_trips_csv(spark, small, str(out))
    assert df.count() == pq.read_metadata(f"{small}/yellow_trips.parquet").num_rows
    assert "airport_fee" not in df.columns and df.columns.index("pickup_hour") == df.columns.index("is_holiday") - 1
    parts = [f for f in os.listdir(out / "csv") if f.endswith(".csv")]
    assert parts and open(out / "csv" / parts[0]).readline().startswith("tpep_pickup_datetime,")
    assert os.path.isdir(out / "staging")
    staged = spark.read.parquet(str(out / "staging"))
    assert staged.exceptAll(df).count() == 0 and df.exceptAll(staged).count() == 0
