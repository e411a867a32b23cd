"""Batch form of the rolling statistics: a trailing window for every trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.operators.trailing import trailing_window
from hackney.sources.dimensions import read_zones
from hackney.streaming.messages import read_messages
from hackney.streaming.rolling import BY_BOROUGH, METRICS, WINDOW_ROWS, trips_with_key


def trailing_stats_by_borough(spark: SparkSession, tables_dir: str, rows: int = WINDOW_ROWS) -> DataFrame:
    """For every combined-topic trip: statistics over it and its borough's 999 previous trips.

    Order is pickup time, then log partition, then offset.  Each borough's
    last row equals the final state of the rolling-statistics stream.
    """
    trips = trips_with_key(read_messages(spark, tables_dir), BY_BOROUGH, read_zones(spark, tables_dir))
    out = trailing_window(trips, "borough", "pickup_datetime", ["partition", "offset"], rows, {}, moments=METRICS)
    return out.select("partition", "offset", "borough", "window_rows",
                      *[f"{p}_{m}" for m in METRICS for p in ("mean", "std")])
