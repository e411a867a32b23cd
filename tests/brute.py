"""Plain-Python computations of the stream results (used by tests only)."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _ts(v):
    if not isinstance(v, str) or not TS.match(v):
        return None
    try:
        return datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def _num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return None if isinstance(v, float) and math.isnan(v) else float(v)


def decode_one(topic, value):
    """Decoded fields of one message, or None when it must be quarantined."""
    try:
        obj = json.loads(value) if value is not None else None
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    pu, do = _int(obj.get("PULocationID")), _int(obj.get("DOLocationID"))
    p, d = _ts(obj.get("pickup_datetime")), _ts(obj.get("dropoff_datetime"))
    if None in (pu, do, p, d):
        return None
    yellow = topic == "trips-yellow"
    pc = _num(obj.get("passenger_count")) if yellow else None
    pt = _num(obj.get("payment_type")) if yellow else None
    return dict(pickup_datetime=p, dropoff_datetime=d, pu_location_id=pu, do_location_id=do,
                trip_distance=_num(obj.get("distance" if yellow else "trip_distance")),
                fare_amount=_num(obj.get("base_fare" if yellow else "fare_amount")),
                passenger_count=None if pc is None else int(pc),
                payment_type=None if pt is None else int(pt),
                source=None if yellow else obj.get("source"))


def window_stats(messages, key_of, late=True, time_of=lambda m, e: e["pickup_datetime"]):
    """Window statistics with the per-partition late rule, by brute force."""
    groups = defaultdict(lambda: defaultdict(list))
    high = {}
    for m in sorted(messages, key=lambda m: (m["topic"], m["partition"], m["offset"])):
        if m["topic"] != "trips-yellow":
            continue
        e = decode_one(m["topic"], m["value"])
        if e is None:
            continue
        t = time_of(m, e)
        epoch = datetime(1970, 1, 1)
        secs = (t - epoch).total_seconds()
        start = epoch + timedelta(seconds=math.floor(secs / 300) * 300)
        part = (m["topic"], m["partition"])
        M = high.get(part)
        high[part] = t if M is None else max(M, t)
        if late and M is not None and start + timedelta(seconds=300) <= M - timedelta(seconds=360):
            continue
        k = key_of(e)
        if k is None:
            continue
        g = groups[(start, k)]
        for c in ("trip_distance", "fare_amount", "passenger_count"):
            g[c].append(e[c])
        g["n"].append(1)
    out = {}
    for (start, k), g in groups.items():
        row = {"rides": len(g["n"])}
        for c in ("trip_distance", "fare_amount", "passenger_count"):
            vals = [v for v in g[c] if v is not None]
            if vals:
                mu = sum(vals) / len(vals)
                row[c] = (mu, math.sqrt(sum((v - mu) ** 2 for v in vals) / len(vals)))
            else:
                row[c] = (None, None)
        out[(start, k)] = row
    return out
