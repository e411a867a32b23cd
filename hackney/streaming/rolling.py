"""Rolling statistics over the latest 1,000 trips of each key.

Per micro-batch, each key's newest 1,000 trips of the batch are found with a
per-group limit (each task keeps at most 1,000 rows per key before the
shuffle, so a key holding a third of the stream moves no more than that),
merged with the key's previous 1,000 and cut back to 1,000.  The window per
key is the state; mean and sample deviation of duration, distance and fare
are computed from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from hackney.functions.time import duration_seconds
from hackney.operators.ranking import top_k_per_group
from hackney.operators.reshape import pivot_mean
from hackney.session import job_state_dir, run_stamp
from hackney.sources.dimensions import read_zones
from hackney.sources.raw import read_snapshot_files
from hackney.streaming.batches import run_with_ticks, start_batches
from hackney.streaming.keys import UNKNOWN_BOROUGH, on_watch_list, with_borough
from hackney.streaming.messages import COMBINED_TOPIC, stream_messages, valid_trips
from hackney.streaming.state import BatchStore

WINDOW_ROWS = 1000
METRICS = ("trip_time", "trip_distance", "fare_amount")


def newest_first() -> list:
    """Order of a key's trips from the newest: pickup time, then partition, then offset."""
    return [F.desc("pickup_datetime"), F.desc("partition"), F.desc("offset")]


@dataclass(frozen=True)
class RollingSpec:
    name: str
    key: str
    key_type: DataType


BY_BOROUGH = RollingSpec("rolling_stats_borough", "borough", StringType())
BY_LOCATION = RollingSpec("rolling_stats_location", "location_id", IntegerType())


def _window_schema(spec: RollingSpec) -> StructType:
    return StructType([StructField(spec.key, spec.key_type, True),
                       StructField("pickup_datetime", TimestampNTZType(), True),
                       StructField("partition", IntegerType(), True),
                       StructField("offset", LongType(), True),
                       *[StructField(m, DoubleType(), True) for m in METRICS]])


def trips_with_key(messages: DataFrame, spec: RollingSpec, zones: DataFrame) -> DataFrame:
    """Valid combined-topic trips with the key, order columns and the three metrics."""
    ev = valid_trips(messages, COMBINED_TOPIC)
    if spec.key == "borough":
        ev = with_borough(ev, zones)
    else:
        ev = ev.where(on_watch_list()).withColumn("location_id", F.col("pu_location_id"))
    return ev.select(spec.key, "pickup_datetime", "partition", "offset",
                     duration_seconds("pickup_datetime", "dropoff_datetime").alias("trip_time"),
                     F.col("trip_distance").cast("double"), F.col("fare_amount").cast("double"))


def window_statistics(window: DataFrame, key: str) -> DataFrame:
    """Rows, mean and sample deviation of each metric per key; deviation NULL below two values."""
    aggs = [F.count(F.lit(1)).alias("window_rows")]
    for m in METRICS:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_samp(m).alias(f"std_{m}")]
    return window.groupBy(key).agg(*aggs)


class RollingStatsStream:
    """A restartable last-N statistics stream for one :class:`RollingSpec`."""

    def __init__(self, spark: SparkSession, tables_dir: str, spec: RollingSpec,
                 state_dir: str | None = None, window_rows: int = WINDOW_ROWS):
        self.spark = spark
        self.tables_dir = tables_dir
        self.spec = spec
        self.n = window_rows
        self.state_dir = state_dir or job_state_dir(spark, spec.name)
        self.store = BatchStore(spark, f"{self.state_dir}/store")
        self.zones = read_zones(spark, tables_dir)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        key = self.spec.key
        schema = _window_schema(self.spec)
        recent = top_k_per_group(trips_with_key(batch, self.spec, self.zones), [key], newest_first(), self.n)
        prev = self.store.read_latest("window", schema, before=batch_id)
        merged = prev.unionByName(recent.select(*schema.fieldNames()))
        window = top_k_per_group(merged, [key], newest_first(), self.n).select(*schema.fieldNames())
        self.store.commit(batch_id, {"window": window})

    def start(self, max_files_per_trigger: int | None = None, trigger_seconds: int | None = None) -> StreamingQuery:
        """Start the stream: over all available messages, or live with a batch every ``trigger_seconds``."""
        stream = stream_messages(self.spark, self.tables_dir, max_files_per_trigger)
        return start_batches(stream, self.process, f"{self.state_dir}/checkpoint", trigger_seconds)

    def run(self, max_files_per_trigger: int | None = None) -> "RollingStatsStream":
        """Process every available message, then stop."""
        self.start(max_files_per_trigger).awaitTermination()
        return self

    def final(self) -> DataFrame:
        window = self.store.read_latest("window", _window_schema(self.spec))
        return window_statistics(window, self.spec.key).orderBy(self.spec.key)


def rolling_stats_by_borough(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Mean and sample deviation over each pickup borough's latest 1,000 combined-topic trips."""
    return RollingStatsStream(spark, tables_dir, BY_BOROUGH, state_dir).run().final()


def rolling_stats_by_location(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Mean and sample deviation over each watch-list zone's latest 1,000 combined-topic trips."""
    return RollingStatsStream(spark, tables_dir, BY_LOCATION, state_dir).run().final()


def snapshot(stats: DataFrame, key: str) -> DataFrame:
    """Long form of ``window_statistics``: one row per key and metric, its value as ``mean,<TAB>std`` text."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.concat_ws(",\t", *[
        F.coalesce(F.col(f"{part}_{m}").cast("string"), F.lit("NaN")) for part in ("mean", "std")]).alias("value")) for m in METRICS]))
    return stats.select(F.col(key).cast("string").alias("key"), values.alias("v")).select("key", "v.*")


def write_rolling_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            every_seconds: int | None = None, run_seconds: float | None = None,
                            state_dir: str | None = None) -> DataFrame:
    """Append the rolling mean and deviation of each borough and watch-list zone to its files.

    Live, ``every_seconds=10`` appends a line per key and metric every 10
    seconds, with or without new rides, until ``run_seconds`` have passed.  By
    default the available messages are processed and one line is appended.
    Each key and metric has a folder of its own below ``out_dir``; its files
    are named by the time of writing.  Returns all snapshots there, in order.
    """
    state = state_dir or job_state_dir(spark, "rolling_snapshots")
    out = out_dir or f"{state}/snapshots"
    streams = [RollingStatsStream(spark, tables_dir, spec, f"{state}/{spec.name}") for spec in (BY_BOROUGH, BY_LOCATION)]

    def append() -> None:
        # At most one row for each borough, watched zone and metric.
        lines = [snapshot(s.final(), s.spec.key) for s in streams]
        (lines[0].unionByName(lines[1]).withColumn("written", F.lit(run_stamp())).coalesce(1)
         .write.mode("append").partitionBy("key", "metric", "written").text(out))

    run_with_ticks([s.start(trigger_seconds=every_seconds and 1) for s in streams], append, every_seconds, run_seconds)
    return read_snapshot_files(spark, out).orderBy("key", "metric", "line_no")


def align_duration_snapshots(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Each borough's mean trip durations side by side: one row per snapshot number, one column per borough.

    Reads the files of ``write_rolling_snapshots`` below ``snapshot_dir``; by
    default they are first written from the message log.
    """
    return pivot_mean(duration_snapshots(spark, tables_dir, snapshot_dir), ["index"], "borough", "mean_trip_time",
                      places=None).orderBy("index")


def duration_snapshots(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The long form: (index, borough, mean_trip_time), numbering each borough's snapshots from 0."""
    snaps = read_snapshot_files(spark, snapshot_dir) if snapshot_dir else write_rolling_snapshots(spark, tables_dir)
    boroughs = read_zones(spark, tables_dir).select(F.col("Borough").alias("key")).union(
        spark.createDataFrame([(UNKNOWN_BOROUGH,)], "key string")).distinct()
    return snaps.where(F.col("metric") == "trip_time").join(boroughs, "key").select(
        F.col("line_no").alias("index"), F.col("key").alias("borough"), F.col("mean").alias("mean_trip_time"))
