"""Zones of the live ride feed that have had no pickup for ten minutes.

A zone's pickups form runs in which neighbours are less than ten minutes apart;
the gaps between runs are its quiet spells.  Runs merge in any order, so a ride
that arrives late, again, or in another read of the stream leads to the same
spells.  The state holds runs, not rides: first the pickups of one read are
pressed into runs of under five minutes, so a busy zone brings few rows.

It grows by one row per spell.

Spells are reported while they last, as soon as the feed's clock, its greatest
pickup, is ten minutes past a zone's last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.operators.scans import prefix_max_before
from hackney.session import job_state_dir
from hackney.sources.trips import DOUBLE, INT, STRING, TS, schema
from hackney.streaming.batches import start_batches
from hackney.streaming.messages import COMBINED_TOPIC, stream_messages, valid_trips
from hackney.streaming.state import BatchStore

QUIET_SECONDS = 600
#: A ride this far behind an earlier one of its partition is late and ignored.
LATE_SECONDS = 360

_RUNS = schema(("location_id", INT), ("begin", TS), ("end", TS))
_SPELLS = schema(("location_id", INT), ("quiet_since", TS), ("quiet_until", TS), ("minutes", DOUBLE))
_MARKS = schema(("topic", STRING), ("partition", INT), ("high", TS))


def _seconds(n: int):
    return F.expr(f"INTERVAL {n} SECONDS")


def merged_runs(runs: DataFrame) -> DataFrame:
    """Runs of each zone with those joined that lie less than ten minutes apart."""
    order = Window.partitionBy("location_id").orderBy("begin", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = (before.isNull() | (F.col("begin") >= before + _seconds(QUIET_SECONDS))).cast("int")
    numbered = runs.withColumn("new", new).withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("location_id", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("run")


def quiet_spells(runs: DataFrame, marks: DataFrame) -> DataFrame:
    """Gaps between a zone's runs, and the open one after its last run up to the greatest pickup in ``marks``."""
    # Passed as text, so no time zone touches it.
    now = F.lit(marks.agg(F.max("high").cast("string")).first()[0]).cast("timestamp_ntz")
    following = F.lead("begin").over(Window.partitionBy("location_id").orderBy("begin"))
    spells = runs.select("location_id", F.col("end").alias("quiet_since"), following.alias("quiet_until"))
    length = F.timestamp_diff("MICROSECOND", F.col("quiet_since"), F.coalesce("quiet_until", now)) / 60e6
    return spells.withColumn("minutes", length).where(F.col("quiet_until").isNotNull() | (F.col("minutes") * 60 >= QUIET_SECONDS))


class QuietZonesStream:
    """Follows the combined topic; a run with the same ``state_dir`` continues where the last one stopped."""

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.state_dir = state_dir or job_state_dir(spark, "quiet_zones")
        self.store = BatchStore(spark, f"{self.state_dir}/store")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        marks = self.store.read_latest("marks", _MARKS, before=batch_id)
        rides = valid_trips(batch, COMBINED_TOPIC).select("topic", "partition", "offset", "pu_location_id", "pickup_datetime").persist()
        # One row per partition of the log is broadcast.
        timely = (prefix_max_before(rides, ["topic", "partition"], "offset", "pickup_datetime", "earlier")
                  .join(F.broadcast(marks), ["topic", "partition"], "left").withColumn("highest", F.greatest("earlier", "high"))
                  .where(F.col("highest").isNull() | (F.col("pickup_datetime") > F.col("highest") - _seconds(LATE_SECONDS))))
        fine = timely.groupBy(F.col("pu_location_id").alias("location_id"), F.window(F.col("pickup_datetime"), f"{QUIET_SECONDS // 2} seconds").alias("slot")).agg(
            F.min("pickup_datetime").alias("begin"), F.max("pickup_datetime").alias("end")).drop("slot")
        runs = merged_runs(self.store.read_latest("runs", _RUNS, before=batch_id).unionByName(fine)).persist()
        marks = marks.unionByName(rides.groupBy("topic", "partition").agg(F.max("pickup_datetime").alias("high"))).groupBy("topic", "partition").agg(F.max("high").alias("high"))
        self.store.commit(batch_id, {"runs": runs, "marks": marks, "open": quiet_spells(runs, marks).where("quiet_until IS NULL")})
        runs.unpersist()
        rides.unpersist()

    def run(self, max_files_per_trigger: int | None = None, trigger_seconds: int | None = None) -> QuietZonesStream:
        """Use all available rides, or keep going live every ``trigger_seconds``."""
        stream = stream_messages(self.spark, self.tables_dir, max_files_per_trigger)
        start_batches(stream, self.process, f"{self.state_dir}/checkpoint", trigger_seconds).awaitTermination()
        return self

    def spells(self) -> DataFrame:
        return quiet_spells(self.store.read_latest("runs", _RUNS), self.store.read_latest("marks", _MARKS))

    def open_spells(self) -> DataFrame:
        """Zones that are quiet now, as of the last finished read."""
        return self.store.read_latest("open", _SPELLS)


def quiet_zones(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """All spells of ten minutes and more in which a zone had no pickup."""
    return QuietZonesStream(spark, tables_dir, state_dir).run().spells()
