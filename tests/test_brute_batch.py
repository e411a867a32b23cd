"""Batch queries without an SQL statement, against plain-Python computations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from hackney.functions.time import holiday_calendar
from hackney.plans import demand, yellow_analytics as ya


def _yellow(path):
    rows = pq.read_table(f"{path}/yellow_trips.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, float) and math.isnan(v):
                r[k] = None
    return rows


def _round_hour(t):
    start = t.replace(minute=0, second=0, microsecond=0)
    into = t - start
    half = timedelta(minutes=30)
    up = into > half or (into == half and start.hour % 2 == 1)
    return start + timedelta(hours=1) if up else start


def _holidays(spark):
    return {r[0] for r in holiday_calendar(spark).select("holiday_date").collect()}


def _mean(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) / len(vals) if vals else None


@pytest.mark.parametrize("where", ["small", "odd"])
def test_approx_medians_within_rank_tolerance(spark, where, request):
    path = request.getfixturevalue(where)
    groups = defaultdict(list)
    for r in _yellow(path):
        if r["fare_amount"] is not None:
            groups[r["tpep_pickup_datetime"].hour].append(r["fare_amount"])
    got = {r.hour: r for r in ya.approx_median_fare_by_hour(spark, path).collect()}
    assert set(got) == set(groups)
    for h, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[h].trips == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[h].median_fare]
        assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= max(0.01 * n, 0.5)


def test_holiday_effect_and_daily_trips(spark, small):
    hol = _holidays(spark)
    rows = _yellow(small)
    flag = [(_round_hour(r["tpep_pickup_datetime"]).date() in hol) for r in rows]
    got = {r.is_holiday: r for r in ya.holiday_effect(spark, small).collect()}
    for f in (True, False):
        sel = [r for r, x in zip(rows, flag) if x == f]
        if not sel:
            continue
        assert math.isclose(got[f].mean_distance, round(_mean([r["trip_distance"] for r in sel]), 2), abs_tol=0.0100001)
        assert math.isclose(got[f].mean_tip, round(_mean([r["tip_amount"] for r in sel]), 2), abs_tol=0.0100001)
    per_date = defaultdict(int)
    for r, x in zip(rows, flag):
        per_date[(x, r["tpep_pickup_datetime"].date())] += 1
    daily = {r.is_holiday: r for r in ya.daily_trips_by_holiday(spark, small).collect()}
    for f in (True, False):
        counts = [c for (x, _), c in per_date.items() if x == f]
        if counts:
            assert daily[f].days == len(counts)
            assert daily[f].mean_daily_trips == math.floor(sum(counts) / len(counts) + 0.5)


def test_rain_effect(spark, small):
    weather = defaultdict(list)
    for w in pq.read_table(f"{small}/weather_hourly.parquet").to_pylist():
        if w["rain"] is not None and not math.isnan(w["rain"]):
            weather[_round_hour(w["time"])].append(w["rain"])
    rain = {h: sum(v) / len(v) for h, v in weather.items()}
    groups = defaultdict(list)
    for r in _yellow(small):
        v = rain.get(_round_hour(r["tpep_pickup_datetime"]))
        if v is not None:
            groups[v >= 0.5].append(r)
    got = {r.rainy: r for r in ya.rain_effect(spark, small).collect()}
    assert set(got) == set(groups)
    for k, sel in groups.items():
        assert got[k].trips == len(sel)
        assert math.isclose(got[k].mean_distance, round(_mean([r["trip_distance"] for r in sel]), 2), abs_tol=0.0100001)


def test_holiday_demand_by_service(spark, small):
    hol = _holidays(spark)
    unified = demand.unified_trips(spark, small).select("service", "pickup_datetime").collect()
    per = defaultdict(int)
    for r in unified:
        per[(r.service, _round_hour(r.pickup_datetime).date() in hol, r.pickup_datetime.date())] += 1
    got = {(r.service, r.is_holiday): r for r in demand.holiday_demand_by_service(spark, small).collect()}
    keys = {(s, f) for s, f, _ in per}
    assert set(got) == keys
    for s, f in keys:
        counts = [c for (s2, f2, _), c in per.items() if (s2, f2) == (s, f)]
        assert got[(s, f)].days == len(counts)
        assert math.isclose(got[(s, f)].mean_daily_rides, sum(counts) / len(counts))


def test_holiday_calendar_covers_stray_years(spark):
    cal = _holidays(spark)
    assert datetime(2088, 7, 5).date() in cal      # 4 July 2088 is a Sunday
    assert datetime(2002, 11, 28).date() in cal
