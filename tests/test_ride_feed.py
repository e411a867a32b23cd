"""Quiet zones and rides delivered once, against plain calculations, cut and restarted streams."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brute import decode_one
from hackney.streaming import delivery, quiet

TYPES = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                   ("timestamp", pa.timestamp("us")), ("key", pa.string()), ("value", pa.string())])


def _made_up_log(seed):
    """Messages of two partitions, with late rides, redeliveries and unreadable values."""
    rng, begin, log = random.Random(seed), datetime(2021, 3, 1), []
    for partition in (0, 1):
        values = []
        for offset in range(400):
            pickup = begin + timedelta(seconds=offset * 45 + rng.choice([0, 5, -50, -359, -360, -4000]))
            ride = {"pickup_datetime": str(pickup), "dropoff_datetime": str(pickup), "PULocationID": 5 if offset == 3 else rng.choice([1, 1, 1, 2, 3, 999]), "DOLocationID": 4,
                    "trip_distance": offset / 10, "fare_amount": 5.0, "source": "Yellow Taxi"}
            odd = rng.random() if offset > 3 else 1
            value = rng.choice(values) if odd < 0.1 else rng.choice(["", "null", "{"]) if odd < 0.15 else json.dumps(ride)
            values.append(value)
            log.append({"topic": "trips-combined", "partition": partition, "offset": offset, "timestamp": begin + timedelta(seconds=offset), "key": None, "value": value})
    return log


def _write(folder, log, parts, name):
    folder.mkdir(parents=True, exist_ok=True)
    for i in range(parts):
        rows = [m for m in log if m["offset"] * parts // 400 == i]
        pq.write_table(pa.Table.from_pylist(rows, schema=TYPES), folder / f"{name}{i}.parquet")


def _expected_spells(log):
    highest, pickups = {}, defaultdict(set)
    for m in sorted(log, key=lambda m: m["offset"]):
        ride = decode_one(m["topic"], m["value"])
        if ride is None:
            continue
        t, top = ride["pickup_datetime"], highest.get(m["partition"])
        if top is None or t > top - timedelta(seconds=360):
            pickups[ride["pu_location_id"]].add(t)
        highest[m["partition"]] = max(t, top or t)
    now, spells = max(highest.values()), set()
    for zone, times in pickups.items():
        times = sorted(times)
        for since, until in zip(times, [*times[1:], None]):
            minutes = ((until or now) - since).total_seconds() / 60
            if minutes >= 10:
                spells.add((zone, since, until, round(minutes, 6)))
    return spells


@pytest.mark.parametrize("parts", [1, 4])
def test_quiet_zones_and_single_deliveries(spark, tmp_path, parts):
    log = _made_up_log(parts)
    folder, states = tmp_path / "tables" / "ride_messages.parquet", [str(tmp_path / s) for s in ("quiet", "rides")]
    half = [m for m in log if m["offset"] < 200]
    _write(folder, half, parts, "a")
    run = lambda: (quiet.QuietZonesStream(spark, str(tmp_path / "tables"), states[0]).run(max_files_per_trigger=1),
                   delivery.run_delivery(spark, str(tmp_path / "tables"), states[1], max_files_per_trigger=1))
    for seen in (half, log, log):
        if seen is log and len(list(folder.iterdir())) <= parts:
            _write(folder, [m for m in log if m["offset"] >= 200], parts, "b")
        spells, rides = run()
        found = {(r.location_id, r.quiet_since, r.quiet_until, round(r.minutes, 6)) for r in spells.spells().collect()}
        assert found == _expected_spells(seen) and any(s[2] is None for s in found)
        assert {r.location_id for r in spells.open_spells().collect()} == {s[0] for s in found if s[2] is None}
        first = {}
        for m in seen:
            if decode_one(m["topic"], m["value"]) is not None:
                first.setdefault((m["partition"], m["value"]), m["offset"])
        rows = rides.read_all("rides", delivery.DECODED_SCHEMA).collect()
        assert sorted((r.partition, r.offset) for r in rows) == sorted((p, o) for (p, _), o in first.items())


def test_only_the_last_hour_is_remembered(spark):
    begin = datetime(2021, 1, 1)
    table = lambda rows: spark.createDataFrame([("t", 0, d, begin + timedelta(minutes=m)) for d, m in rows], delivery._SEEN_SCHEMA)
    kept = delivery.still_remembered(table([(b"a", 0), (b"b", 30)]), table([(b"c", 90)]))
    assert {bytes(r.digest) for r in kept.collect()} == {b"b", b"c"}
