"""Stream jobs against brute-force computations, split inputs and restarts."""

import json
import math
import os
import shutil
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from brute import decode_one, window_stats
from hackney.functions.numeric import merge_moments, moment_parts
from hackney.operators.trailing import trailing_window
from hackney.streaming import decode as D
from hackney.streaming import kmeans as K
from hackney.streaming import messages as M
from hackney.streaming import rolling as R
from hackney.streaming import windows as W
from pyspark.sql import functions as F


def _messages(path):
    return pq.read_table(os.path.join(path, "ride_messages.parquet")).to_pylist()


def _zones(path):
    return {r["LocationID"]: r["Borough"] for r in pq.read_table(os.path.join(path, "taxi_zones.parquet")).to_pylist()}


def split_tables(src, dst, parts=3):
    """Copy the zone lookup and cut the message log into ``parts`` files in log order."""
    os.makedirs(dst, exist_ok=True)
    shutil.copy(os.path.join(src, "taxi_zones.parquet"), os.path.join(dst, "taxi_zones.parquet"))
    table = pq.read_table(os.path.join(src, "ride_messages.parquet"))
    rows = sorted(table.to_pylist(), key=lambda m: m["offset"])
    folder = os.path.join(dst, "ride_messages.parquet")
    os.makedirs(folder, exist_ok=True)
    step = math.ceil(len(rows) / parts)
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        part = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), part)
        os.utime(part, (1_600_000_000 + i, 1_600_000_000 + i))  # a file stream reads the oldest file first


def _check_windows(got_rows, expected, key):
    got = {(r.window_start, getattr(r, key)): r for r in got_rows}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g.rides == e["rides"]
        for name, col in (("distance", "trip_distance"), ("fare", "fare_amount"), ("passengers", "passenger_count")):
            mean, std = e[col]
            for a, b in ((getattr(g, f"mean_{name}"), mean), (getattr(g, f"std_{name}"), std)):
                assert (a is None) == (b is None)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)


def test_decode_matches_brute_force(spark, odd, tmp_path):
    msgs = _messages(odd)
    store = D.run_decoder(spark, odd, str(tmp_path / "dec"))
    got = {(r.topic, r.partition, r.offset): r for r in D.decode_ride_messages(spark, odd, str(tmp_path / "dec")).collect()}
    bad = D.quarantined_messages(store).count()
    assert len(got) + bad == len(msgs)
    for m in msgs:
        e = decode_one(m["topic"], m["value"])
        k = (m["topic"], m["partition"], m["offset"])
        assert (e is None) == (k not in got), m["value"]
        if e is not None:
            g = got[k]
            for c, v in e.items():
                a = getattr(g, c)
                assert a == v or (isinstance(v, float) and math.isclose(a, v)), (c, a, v, m["value"])


@pytest.mark.parametrize("where", ["small", "odd"])
def test_window_stats_by_borough_brute_force(spark, where, request):
    path = request.getfixturevalue(where)
    zones = _zones(path)
    expected = window_stats(_messages(path), lambda e: zones.get(e["pu_location_id"], "Unknown"))
    _check_windows(W.window_stats_by_borough(spark, path).collect(), expected, "borough")


def test_window_stats_by_location_brute_force(spark, small):
    watch = {132, 138, 230, 161, 237, 79, 186, 249, 90, 48}
    expected = window_stats(_messages(small), lambda e: e["pu_location_id"] if e["pu_location_id"] in watch else None)
    _check_windows(W.window_stats_by_location(spark, small).collect(), expected, "location_id")


def test_window_stats_by_message_time_brute_force(spark, small):
    zones = _zones(small)
    expected = window_stats(_messages(small), lambda e: zones.get(e["pu_location_id"], "Unknown"), late=False,
                            time_of=lambda m, e: m["timestamp"])
    _check_windows(W.window_stats_by_message_time(spark, small).collect(), expected, "borough")


def test_window_stats_over_several_batches_and_restart(spark, medium, tmp_path):
    tables = str(tmp_path / "tables")
    split_tables(medium, tables)
    zones = _zones(medium)
    expected = window_stats(_messages(medium), lambda e: zones.get(e["pu_location_id"], "Unknown"))
    state = str(tmp_path / "state")
    stream = W.WindowStatsStream(spark, tables, W.BY_BOROUGH, state).run(max_files_per_trigger=1)
    assert len({b for b, _, _ in stream.store.commits()}) == 3
    _check_windows(stream.final().collect(), expected, "borough")
    again = W.WindowStatsStream(spark, tables, W.BY_BOROUGH, state).run(max_files_per_trigger=1)
    _check_windows(again.final().collect(), expected, "borough")


def test_a_batch_reads_only_the_state_of_the_batch_before(spark, medium, tmp_path, monkeypatch):
    tables = str(tmp_path / "tables")
    split_tables(medium, tables, parts=5)
    stream = W.WindowStatsStream(spark, tables, W.BY_BOROUGH, str(tmp_path / "state"))
    read_log, entries = stream.store._read_log, []
    monkeypatch.setattr(stream.store, "_read_log", lambda pattern: entries.append(read_log(pattern)) or entries[-1])
    monkeypatch.setattr(stream.store, "read_all", lambda *args, **kwargs: pytest.fail("read the state of all batches"))
    stream.run(max_files_per_trigger=1)
    assert len(entries) > 5 and all(len({batch for batch, _, _ in found}) <= 1 for found in entries)
    assert stream.current().count() > 0
    assert all(len({batch for batch, _, _ in found}) <= 1 for found in entries)


def _last_n(path, n):
    zones = _zones(path)
    per = {}
    for m in _messages(path):
        if m["topic"] != "trips-combined":
            continue
        e = decode_one(m["topic"], m["value"])
        if e is None:
            continue
        b = zones.get(e["pu_location_id"], "Unknown")
        per.setdefault(b, []).append(((e["pickup_datetime"], m["partition"], m["offset"]), e))
    out = {}
    for b, rows in per.items():
        window = [e for _, e in sorted(rows, key=lambda r: r[0])[-n:]]
        t = [(e["dropoff_datetime"] - e["pickup_datetime"]).total_seconds() for e in window]
        f = [e["fare_amount"] for e in window if e["fare_amount"] is not None]
        out[b] = (len(window), sum(t) / len(t), np.std(f, ddof=1) if len(f) > 1 else None)
    return out


def test_rolling_window_over_batches_and_restart(spark, medium, tmp_path):
    tables = str(tmp_path / "tables")
    split_tables(medium, tables)
    state = str(tmp_path / "state")
    expected = _last_n(medium, 25)
    for _ in range(2):
        stream = R.RollingStatsStream(spark, tables, R.BY_BOROUGH, state, window_rows=25).run()
        got = {r.borough: r for r in stream.final().collect()}
        assert set(got) == set(expected)
        for b, (n, mean_t, std_f) in expected.items():
            assert got[b].window_rows == n
            assert math.isclose(got[b].mean_trip_time, mean_t, rel_tol=1e-9)
            assert (std_f is None and got[b].std_fare_amount is None) or math.isclose(got[b].std_fare_amount, std_f, rel_tol=1e-9)


def test_trailing_window_with_hot_key(spark):
    base = datetime(2021, 1, 1)
    rows = [("hot", base + timedelta(minutes=7 * i), i % 3, i, float(i)) for i in range(40)]
    rows += [("cold", base + timedelta(hours=i), 0, 100 + i, float(i * i)) for i in range(5)]
    rows += [("hot", base + timedelta(minutes=14), 9, 999, None)]   # same time as another row, NULL value
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, partition int, offset long, v double")
    out = trailing_window(df, "k", "ts", ["partition", "offset"], 3,
                          {"n": F.count(F.lit(1)), "mean_v": F.avg("v")}, segment_rows=4)
    got = {(r.k, r.offset): (r.n, r.mean_v) for r in out.collect()}
    assert len(got) == len(rows)
    for key in ("hot", "cold"):
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(seq):
            frame = seq[max(0, i - 2):i + 1]
            vals = [x[4] for x in frame if x[4] is not None]
            n, mean_v = got[(key, r[3])]
            assert n == len(frame)
            assert (mean_v is None and not vals) or math.isclose(mean_v, sum(vals) / len(vals))


def test_trailing_moments_equal_plain_ones_at_any_window_length(spark):
    base = datetime(2021, 1, 1)
    rng = np.random.default_rng(6)
    # A large common part, which running sums of squares would not survive.
    rows = [(k, base + timedelta(minutes=11 * i), i, None if i % 7 < 3 else 1e9 + float(rng.integers(0, 50)))
            for k, n in (("hot", 90), ("cold", 4), (None, 13)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, offset long, v double")
    for length, segment_rows in ((1, 1), (5, 5), (5, 17), (8, 20), (200, 200)):
        out = trailing_window(df, "k", "ts", ["offset"], length, {"last": F.max("offset")}, segment_rows, moments=["v"])
        got = {(r.k, r.offset): r for r in out.collect()}
        assert len(got) == len(rows)
        for k in ("hot", "cold", None):
            mine = [r[3] for r in rows if r[0] == k]
            for i in range(len(mine)):
                frame = mine[max(0, i - length + 1):i + 1]
                values = [v for v in frame if v is not None]
                r = got[(k, i)]
                assert (r.window_rows, r.last) == (len(frame), i)
                assert r.mean_v is None if not values else math.isclose(r.mean_v, np.mean(values), rel_tol=1e-12)
                assert r.std_v is None if len(values) < 2 else math.isclose(r.std_v, np.std(values, ddof=1), rel_tol=1e-6, abs_tol=1e-6)


def test_trailing_stats_do_not_walk_through_every_window(spark, small):
    from hackney.plans.trailing import trailing_stats_by_borough
    plan = trailing_stats_by_borough(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RowFrame, -999, currentrow$())" not in plan
    assert "specifiedwindowframe(RowFrame, unboundedpreceding$(), currentrow$())" in plan


def _kmeans_expected(x, size, clusters):
    """Centres after each stretch of ``size`` rides, one ride at a time."""
    different = list(dict.fromkeys(map(tuple, x[:size])))[:clusters]
    centres = np.array(different + different[-1:] * (clusters - len(different)), dtype=float)
    counts, out = np.zeros(clusters), []
    for begin in range(0, len(x) - size + 1, size):
        received, sums = np.zeros(clusters), np.zeros((clusters, 3))
        for ride in x[begin:begin + size]:
            nearest = int(((centres - ride) ** 2).sum(axis=1).argmin())
            received[nearest] += 1
            sums[nearest] += ride
        hit = received > 0
        centres = centres.copy()
        centres[hit] = (centres * counts[:, None] + sums)[hit] / (counts + received)[hit, None]
        counts += received
        out.append(centres)
    return out


def _ride_log(folder, rides, first=0):
    """A message file of made-up yellow rides with these distances, fares and passengers."""
    begin = datetime(2021, 1, 1)
    rows = [{"topic": "trips-yellow", "partition": 0, "offset": first + i, "timestamp": begin, "key": None, "value": json.dumps(
        {"pickup_datetime": str(begin + timedelta(seconds=7 * ((first + i) % 1000))), "dropoff_datetime": "2021-01-02 00:00:00", "PULocationID": 1,
         "DOLocationID": 5, "distance": d, "base_fare": f, "passenger_count": p, "payment_type": 1})} for i, (d, f, p) in enumerate(rides)]
    types = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                       ("timestamp", pa.timestamp("us")), ("key", pa.string()), ("value", pa.string())])
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=types), folder / f"{first:09d}.parquet")


def test_online_kmeans_equals_the_plain_sequence_across_restarts(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    rides = np.column_stack([rng.gamma(2, 2, 4700), rng.gamma(3, 5, 4700), rng.integers(1, 6, 4700)]).round(2).tolist()
    log, state = tmp_path / "tables" / "ride_messages.parquet", str(tmp_path / "state")
    expected = _kmeans_expected(rides, 100, 8)
    stream = lambda: K.OnlineKMeansStream(spark, str(tmp_path / "tables"), state, rides_per_update=100)
    _ride_log(log, rides[:3050])
    with monkeypatch.context() as stopped:
        # The job stops after the centres are updated and before their messages are sent.
        stopped.setattr(K.OnlineKMeansStream, "publish", lambda self: 1 / 0)
        with pytest.raises(Exception):
            stream().run()
    assert stream().published().count() == 0 and stream().centroids().count() == 30
    _ride_log(log, rides[3050:], first=3050)
    for _ in range(2):
        done = stream().run()
        rows = done.centroids().collect()
        assert [(r.batch_no, r.rides_seen) for r in rows] == [(n, 100 * n) for n in range(1, 48)]
        assert [r.last_pickup for r in rows] == [datetime(2021, 1, 1) + timedelta(seconds=7 * ((100 * n - 1) % 1000)) for n in range(1, 48)]
        assert np.allclose([r.centroids for r in rows], expected, rtol=1e-9)
        sent = done.published().orderBy("batch_no").collect()
        assert [m.batch_no for m in sent] == list(range(1, 48))
        assert np.allclose([json.loads(m.value)["centroids"] for m in sent], expected, rtol=1e-9)


def test_a_backlog_of_many_files_is_read_at_once(spark, tmp_path):
    rng = np.random.default_rng(5)
    rides = np.column_stack([rng.gamma(2, 2, 400), rng.gamma(3, 5, 400), rng.integers(1, 6, 400)]).round(2).tolist()
    for first in range(0, 400, 80):
        _ride_log(tmp_path / "ride_messages.parquet", rides[first:first + 80], first)
    stream = K.OnlineKMeansStream(spark, str(tmp_path), str(tmp_path / "state"), rides_per_update=50).run()
    assert len(stream.store.paths("model")) == 1
    assert np.allclose([r.centroids for r in stream.centroids().collect()], _kmeans_expected(rides, 50, 8), rtol=1e-9)


def test_centres_stay_exact_when_few_open_rides_fit_a_pass(spark, monkeypatch):
    monkeypatch.setattr(K, "_OPEN_RIDES", 50)
    rng = np.random.default_rng(4)
    # Rides on a grid, so that many are as near to one centre as to another.
    rides = rng.integers(0, 6, (900, 3)).astype(float).tolist()
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rides)], "seq long, trip_distance double, fare_amount double, passenger_count double")
    found = K.update_centres(table, K.first_centres(table.where("seq < 30"), 3), 30, 30)
    assert np.allclose([c.positions for c in found], _kmeans_expected(rides, 30, 3), rtol=1e-9)


def test_trailing_last_rows_equal_rolling_state(spark, small):
    from hackney.plans.trailing import trailing_stats_by_borough
    from hackney.streaming.messages import COMBINED_TOPIC, read_messages, valid_trips
    from pyspark.sql import Window
    order = valid_trips(read_messages(spark, small), COMBINED_TOPIC).select("partition", "offset", "pickup_datetime")
    trailing = trailing_stats_by_borough(spark, small).join(order, ["partition", "offset"])
    w = Window.partitionBy("borough").orderBy(F.desc("pickup_datetime"), F.desc("partition"), F.desc("offset"))
    last = {r.borough: r for r in trailing.withColumn("r", F.row_number().over(w)).where("r = 1").collect()}
    final = {r.borough: r for r in R.rolling_stats_by_borough(spark, small).collect()}
    assert set(last) == set(final)
    for b, r in final.items():
        for c in ("window_rows", "mean_trip_time", "std_trip_time", "mean_trip_distance", "std_fare_amount"):
            a, e = getattr(last[b], c), getattr(r, c)
            assert (a is None and e is None) or math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)


def test_published_messages_equal_final_windows(spark, small):
    msgs = W.publish_window_stats(spark, small)
    final = {(r.window_start, r.borough): r for r in W.window_stats_by_borough(spark, small).collect()}
    got = {(r.window_start, r.entity_name): r for r in msgs.where("entity_type = 'borough'").collect()}
    assert set(got) == set(final)
    for k, r in final.items():
        assert got[k]["count"] == r.rides
        assert (r.std_fare is None and got[k].std_fare is None) or math.isclose(got[k].std_fare, r.std_fare, abs_tol=1e-9)


def test_window_stats_do_not_depend_on_session_zone(spark, small):
    expected = {(r.window_start, r.borough, r.rides) for r in W.window_stats_by_borough(spark, small).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.window_start, r.borough, r.rides) for r in W.window_stats_by_borough(spark, small).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_payloads_are_parsed_once(spark, small):
    from hackney.streaming.messages import YELLOW_TOPIC, read_messages, valid_trips
    plan = valid_trips(read_messages(spark, small), YELLOW_TOPIC)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_decode_rejects_what_is_not_json(spark):
    from hackney.streaming.messages import MESSAGE_SCHEMA, decode
    ok = '{"pickup_datetime": "2021-01-01 00:00:00", "dropoff_datetime": "2021-01-01 00:10:00", ' \
         '"PULocationID": 1, "DOLocationID": 2, "distance": 1.5, "base_fare": 9.0, "passenger_count": NaN}'
    # Made-up corrupt payloads for this test.
    values = [ok, ok.replace('"', "'"), ok[:-5], "null", "", "[1, 2]", ok.replace('"PULocationID": 1', '"PULocationID": "1"'),
              ok.replace('"PULocationID": 1', '"PULocationID": 1.0'), ok.replace("00:10:00", "2021-01-01 00:10")]
    rows = [("trips-yellow", 0, i, datetime(2021, 1, 1), None, v) for i, v in enumerate(values)]
    got = decode(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r.is_valid for r in got] == [True] + [False] * (len(values) - 1)
    assert got[0].passenger_count is None and got[0].trip_distance == 1.5
    for r, v in zip(got, values):
        assert (decode_one("trips-yellow", v) is not None) == r.is_valid


def test_location_windows_over_several_batches(spark, medium, tmp_path):
    tables = str(tmp_path / "tables")
    split_tables(medium, tables, parts=4)
    watch = {132, 138, 230, 161, 237, 79, 186, 249, 90, 48}
    expected = window_stats(_messages(medium), lambda e: e["pu_location_id"] if e["pu_location_id"] in watch else None)
    stream = W.WindowStatsStream(spark, tables, W.BY_LOCATION, str(tmp_path / "state")).run(max_files_per_trigger=1)
    _check_windows(stream.final().collect(), expected, "location_id")


def test_last_message_holds_the_whole_window_after_a_restart(spark, medium, tmp_path):
    """A second log partition brings rides for windows that the first one closed."""
    tables, state = tmp_path / "tables", str(tmp_path / "state")
    folder = tables / "ride_messages.parquet"
    folder.mkdir(parents=True)
    shutil.copy(os.path.join(medium, "taxi_zones.parquet"), tables / "taxi_zones.parquet")
    log = pq.read_table(os.path.join(medium, "ride_messages.parquet"))
    for partition in sorted(set(log["partition"].to_pylist())):
        pq.write_table(log.filter(pc.equal(log["partition"], partition)), folder / f"{partition}.parquet")
        messages = W.publish_window_stats(spark, str(tables), state).collect()
    for spec, ident in ((W.BY_BOROUGH, "entity_name"), (W.BY_LOCATION, "entity_id")):
        last = {(r.window_start, r[ident]): (r["count"], r.mean_fare) for r in messages if r.entity_type == spec.entity_type}
        final = W.WindowStatsStream(spark, str(tables), spec, f"{state}/{spec.name}").final().collect()
        assert set(last) == {(r.window_start, r[spec.key]) for r in final}
        for r in final:
            count, fare = last[r.window_start, r[spec.key]]
            assert count == r.rides and (fare == r.mean_fare or math.isclose(fare, r.mean_fare, rel_tol=1e-12))


def test_text_after_the_object_makes_a_message_invalid(spark):
    # Made-up payloads: one whole object, and the same one with text after it.
    whole = ('{"pickup_datetime": "2021-01-01 00:00:00", "dropoff_datetime": "2021-01-01 00:10:00", "PULocationID": 1, '
             '"DOLocationID": 2, "trip_distance": 1.0, "fare_amount": 5.0, "source": "Yellow Taxi"}')
    rows = [("trips-combined", 0, i, datetime(2021, 1, 1), v) for i, v in enumerate((whole, whole + " x", whole + whole, whole + "}", whole + "," + whole))]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")
    assert [r.is_valid for r in M.decode(log).orderBy("offset").collect()] == [True, False, False, False, False]


def test_equal_values_have_no_deviation(spark):
    fares = spark.range(50).select((F.col("id") % 3).alias("part"), F.lit(329.71).alias("fare"))
    parts = fares.groupBy("part").agg(moment_parts(F.col("fare")).alias("m"))
    merged = parts.agg(merge_moments(F.collect_list("m")).alias("m")).first().m
    assert merged.n == 50 and merged.mean == pytest.approx(329.71) and merged.spread == pytest.approx(0, abs=1e-20)


def _rides_in(rows):
    return {r.entity: r.rides for r in rows}


def test_report_repeats_without_new_rides(spark, small, capsys):
    rows = W.current_window_report(spark, small, every_seconds=12, run_seconds=36).collect()
    times = sorted({r.reported_at for r in rows})
    assert len(times) >= 2
    last, before = ([r for r in rows if r.reported_at == t] for t in (times[-1], times[-2]))
    assert {r.entity_type for r in last} == {"borough", "location"} and _rides_in(last) == _rides_in(before)
    assert capsys.readouterr().out.count(last[0].line) >= 2
    final = W.window_stats_by_borough(spark, small).collect()
    for r in last:
        if r.entity_type == "borough":
            newest = max((w for w in final if w.borough == r.entity), key=lambda w: w.window_start)
            assert (r.window_start, r.rides) == (newest.window_start, newest.rides)
            assert f"fare={newest.mean_fare:.2f}" in r.line


def test_snapshots_are_appended_and_aligned(spark, small, tmp_path):
    out, state = str(tmp_path / "snapshots"), str(tmp_path / "state")
    for _ in range(2):
        snaps = R.write_rolling_snapshots(spark, small, out, state_dir=state).collect()
    stats = {r.borough: r for r in R.rolling_stats_by_borough(spark, small).collect()}
    stats |= {str(r.location_id): r for r in R.rolling_stats_by_location(spark, small).collect()}
    assert {(r.key, r.metric, r.line_no) for r in snaps} == {(k, m, i) for k in stats for m in R.METRICS for i in (0, 1)}
    for r in snaps:
        for part in ("mean", "std"):
            expected = getattr(stats[r.key], f"{part}_{r.metric}")
            assert getattr(r, part) == (None if expected is None else pytest.approx(expected, rel=1e-12))
    boroughs = {k for k in stats if not k.isdigit()}
    wide = R.align_duration_snapshots(spark, small, out)
    assert set(wide.columns) == {"index"} | boroughs
    assert [r["index"] for r in wide.collect()] == [0, 1]
    assert all(r[b] == pytest.approx(stats[b].mean_trip_time) for r in wide.collect() for b in boroughs)
    assert R.duration_snapshots(spark, small, out).count() == 2 * len(boroughs)
