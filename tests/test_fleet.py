"""Rides under way at once and rides that could share a car, against plain calculations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from hackney.plans import fleet
from oracle import assert_same_rows

START = datetime(2024, 2, 27, 23)
CASES = [(fleet.peak_rides_under_way, fleet.PEAK_RIDES_UNDER_WAY_SQL),
         (fleet.poolable_rides_by_route, fleet.POOLABLE_RIDES_BY_ROUTE_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert assert_same_rows(query(spark, folder), folder, sql) > 0


def test_most_under_way_equals_counting_every_minute(spark):
    rng = random.Random(4)
    spans = [(rng.choice("ab"), rng.randrange(3000), rng.choice([1, 20, 60, 4000])) for _ in range(60)] + [("c", 60, 5 * 1440), ("d", 30, 30)]
    rides = [(s, START + timedelta(minutes=m), START + timedelta(minutes=m + n)) for s, m, n in spans]
    levels = defaultdict(dict)
    for service, start, n in spans:
        for minute in range(start, start + n):
            at = START + timedelta(minutes=minute)
            levels[service, at.date()][at] = levels[service, at.date()].get(at, 0) + 1
    expected = {k: min((-n, at) for at, n in v.items()) for k, v in levels.items()}
    df = spark.createDataFrame(rides + [("a", START, None)], "service string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r.service, r.ride_date): (-r.peak_rides, r.peak_at) for r in fleet.most_under_way(df).collect()}
    assert found == expected
    assert max(day for service, day in found if service == "d") == START.date()  # It ends at midnight.


def test_pairs_of_a_route(spark):
    minutes = {1: [0, 4, 8], 2: [0, 4, 8, 12], 3: [0, 5], 4: [0, 5.01], 5: [0], 6: [58, 61, 61, 70, 80, 84, 89]}
    rows = [("yellow", zone, 7, START + timedelta(minutes=m)) for zone, at in minutes.items() for m in at]
    df = spark.createDataFrame(rows, "service string, pu_location_id int, do_location_id int, pickup_datetime timestamp_ntz")
    found = {r.pu_location_id: (r.rides, r.saved_rides) for r in fleet.pooled_pairs(df).collect()}
    assert found == {1: (3, 1), 2: (4, 2), 3: (2, 1), 4: (2, 0), 5: (1, 0), 6: (7, 2)}
    assert fleet.pooled_pairs(df.limit(0)).count() == 0 and fleet.pooled_pairs(df).where("saved_share > 0.5").count() == 0
