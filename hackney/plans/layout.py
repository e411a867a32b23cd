"""A copy of the cleaned trips whose files answer lookups by pickup zone and time.

Rows follow a curve that winds through zones and times together, so each part of
a file covers few zones over a short time.  Readers skip the other parts by the
least and greatest values that Parquet keeps for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.plans.cleaning import UNIFIED_SCHEMA
from hackney.plans.demand import trips_of
from hackney.session import new_output_dir, run_stamp
from hackney.sources.files import read_back

#: Measured size of one cleaned trip in Parquet.
ROW_BYTES = 25
FILE_BYTES = 200 * 1024 * 1024
#: 2 to this power steps along each of the two.
STEPS_BITS = 8


def even_steps(counts: DataFrame, value: str, out: str, bits: int = STEPS_BITS) -> DataFrame:
    """(value, out): steps from 0 to 2^bits - 1 along ``value`` with about the same ``rows`` in each.

    ``counts`` holds one row per value.  A value isn't split, so a frequent one fills several steps.
    """
    upto = Window.orderBy(F.asc_nulls_first(value)).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    before = F.coalesce(F.sum("rows").over(upto), F.lit(0)) + F.col("rows") / 2
    return counts.select(value, F.floor(before / F.sum("rows").over(total) * 2**bits).cast("int").alias(out))


def interleaved(first: Column, second: Column, bits: int = STEPS_BITS) -> Column:
    """The place of two steps on the curve: their bits in turn, the highest of ``first`` in front."""
    bit = lambda c, i, to: F.shiftleft(F.shiftright(c, i).bitwiseAND(1), to)
    return sum((bit(first, i, 2 * i + 1) + bit(second, i, 2 * i) for i in range(bits)), F.lit(0))


def lay_out_trips_for_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None, trips: DataFrame | None = None,
                             file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all cleaned trips along the curve in files of about ``file_bytes`` and return them read back.

    Trips without a zone lie together.  Each run writes a version of its own below
    ``out_dir`` and returns that version alone, so nobody's files are removed.
    """
    trips = trips_of(spark, tables_dir, trips)
    # One row per zone and day: bounded by the calendar, however many trips there are.
    counts = trips.groupBy(F.col("pu_location_id").alias("zone"), F.to_date("pickup_datetime").alias("day")).agg(F.count("*").alias("rows")).checkpoint()
    zones = even_steps(counts.groupBy("zone").agg(F.sum("rows").alias("rows")), "zone", "zone_step")
    days = even_steps(counts.groupBy("day").agg(F.sum("rows").alias("rows")), "day", "day_step")
    files = max(1, round((counts.agg(F.sum("rows")).first()[0] or 0) * ROW_BYTES / file_bytes))
    path = f"{out_dir}/{run_stamp()}" if out_dir else new_output_dir(spark, "trips_for_lookup")
    (trips.join(F.broadcast(zones), F.col("pu_location_id").eqNullSafe(F.col("zone")))
     .join(F.broadcast(days), F.to_date("pickup_datetime").eqNullSafe(F.col("day")))
     .withColumn("place", interleaved(F.col("zone_step"), F.col("day_step")))
     .repartitionByRange(files, "place", "pu_location_id", "pickup_datetime")
     .sortWithinPartitions("place", "pu_location_id", "pickup_datetime")
     .select(*UNIFIED_SCHEMA.fieldNames()).write.parquet(path))
    return read_back(spark, path, UNIFIED_SCHEMA)
