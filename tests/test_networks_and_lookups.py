"""Nearest amenities, zone ranks, weather carried forward and the lookup layout against plain calculations."""

import math

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hackney.operators.nearest import nearest_points
from hackney.operators.scans import carry_forward
from hackney.plans import enrichment, geography, layout, network
from hackney.plans.cleaning import unified_trips
from hackney.session import shared_dir
from oracle import assert_same_rows


def test_nearest_amenities_equal_all_pairs(spark, small):
    zones = geography.zone_outlines(spark, small)
    centre = geography.shape_centroid(F.col("shape"))
    places = zones.select("OBJECTID", centre["x"], centre["y"]).collect()
    points = {(r.layer, r.amenity_id, r.x_ft, r.y_ft) for r in geography.reproject_amenities(spark, small).collect()}
    expected = {}
    for place, x, y in places:
        for layer, _ in geography.FEATURE_LAYERS:
            near = sorted((math.hypot(px - x, py - y), i) for group, i, px, py in points if group == layer)[:3]
            expected |= {(place, layer, n): (i, d) for n, (d, i) in enumerate(near, 1)}
    found = {(r.OBJECTID, r.layer, r.rank): (r.amenity_id, r.distance_ft) for r in geography.nearest_amenities_by_zone(spark, small).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == i and math.isclose(found[k][1], d, abs_tol=1e-6) for k, (i, d) in expected.items())


def test_nearest_points_far_apart_too_few_or_missing(spark):
    shared_dir(spark)
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 1e6, 0.0), (3, None, 1.0)], "place int, x double, y double")
    points = spark.createDataFrame([("a", 1, 3.0, 4.0), ("a", 1, 3.0, 4.0), ("a", 2, -3.0, 4.0), ("a", 3, None, 0.0), ("b", 9, 1e6, 2.0)], "kind string, id int, x double, y double")
    rows = nearest_points(places, points, "place", "kind", ["a", "b", "c"], "id", 2).collect()
    found = {(r.place, r.kind, r["rank"]): (r.id, round(r.distance)) for r in rows}
    assert found == {(1, "a", 1): (1, 5), (1, "a", 2): (2, 5), (1, "b", 1): (9, 10**6), (2, "a", 1): (1, 999997), (2, "a", 2): (2, 1000003), (2, "b", 1): (9, 2)}
    assert nearest_points(places, points.limit(0), "place", "kind", ["a"], "id", 2).count() == 0


def test_zone_scores_equal_a_power_iteration(spark):
    rng = np.random.default_rng(2)
    rides = rng.integers(0, 9, (12, 12)) * (rng.random((12, 12)) < 0.3)
    rides[3] = 0
    rides[:, 7] = 0
    rides[7, 1] = 5
    flows = [(i, j, int(n)) for (i, j), n in np.ndenumerate(rides) if n]
    zones = sorted({z for i, j, _ in flows for z in (i, j)})
    chance = np.array([[rides[i, j] / rides[i].sum() if rides[i].sum() else 1 / len(zones) for j in zones] for i in zones])
    goes_on = np.array([0.85 if rides[i].sum() else 1.0 for i in zones])[:, None]
    step, score = goes_on * chance + (1 - goes_on) / len(zones), np.full(len(zones), 1 / len(zones))
    for _ in range(500):
        score = score @ step
    table = spark.createDataFrame(flows, "origin int, target int, rides long")
    found = {r.zone: r.score for r in network.visit_shares(table).collect()}
    assert sorted(found) == zones and np.allclose([found[z] for z in zones], score, rtol=1e-6)
    assert network.visit_shares(table.limit(0)).count() == 0


def test_weather_at_pickup_equals_an_as_of_join(spark, small, odd):
    for folder in (small, odd):
        assert_same_rows(enrichment.weather_at_pickup(spark, folder), folder, enrichment.WEATHER_AT_PICKUP_SQL)


def test_values_are_carried_across_blocks(spark):
    rows = [(0, None, 5), (1, 1, None), (2, None, None), (35, None, 7), (36, 4, None), (77, None, None)]
    table = spark.createDataFrame(rows, "t int, a int, b int").withColumn("block", F.floor(F.col("t") / 10))
    assert [tuple(r)[:3] for r in carry_forward(table, "t", "block", ["a", "b"]).orderBy("t").collect()] == [
        (0, None, 5), (1, 1, 5), (2, 1, 5), (35, 1, 7), (36, 4, 7), (77, 4, 7)]


def _row_groups(table):
    """(least and greatest zone, least and greatest pickup) of every row group."""
    for path in table.inputFiles():
        meta = pq.ParquetFile(path.removeprefix("file://")).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        for g in range(meta.num_row_groups):
            zone, pickup = (meta.row_group(g).column(names.index(c)).statistics for c in ("pu_location_id", "pickup_datetime"))
            yield zone.min, zone.max, pickup.min, pickup.max


def test_lookups_read_few_parts(spark, medium, tmp_path):
    trips = unified_trips(spark, medium).cache()
    size = trips.count() * layout.ROW_BYTES // 400
    for _ in range(2):
        table = layout.lay_out_trips_for_lookup(spark, medium, str(tmp_path / "curve"), trips, file_bytes=size)
        assert table.exceptAll(trips).count() == trips.exceptAll(table).count() == 0
    trips.repartitionByRange(400, "pickup_datetime").sortWithinPartitions("pickup_datetime").write.parquet(str(tmp_path / "by_time"))
    curve, by_time = (list(_row_groups(t)) for t in (table, spark.read.parquet(str(tmp_path / "by_time"))))
    lookups = trips.where("pu_location_id IS NOT NULL").select("pu_location_id", F.year("pickup_datetime")).distinct().collect()
    read = lambda groups: np.mean([sum(a is None or (a <= z <= b and lo.year <= y <= hi.year) for a, b, lo, hi in groups) for z, y in lookups])
    assert read(curve) < read(by_time) / 2
    for year in (2018, 2023):
        assert sum(lo.year <= year <= hi.year for _, _, lo, hi in curve) < len(curve) / 2
    for zone in (10, 132):
        assert sum(a is None or a <= zone <= b for a, b, _, _ in curve) < len(curve) / 2
    trips.unpersist()
