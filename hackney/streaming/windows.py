"""Tumbling-window statistics over trip messages, with per-partition lateness.

For every key (pickup borough or watch-list zone) and 5-minute window the
stream keeps a count and, for distance, fare and passengers, the number of
values, their mean and their summed squared distance from it.  These merge, so
each micro-batch aggregates its own events first (partial aggregation on
every task) and only the small per-window partials are merged into state.

Late events follow the order of each log partition: an event is dropped
when its window ended at least 360 s before the greatest event time seen
earlier in the same topic and partition.  A window is closed, and leaves
the active state, once every partition has moved 360 s past its end.

State lives in a :class:`~hackney.streaming.state.BatchStore`: per batch the
active windows, the closed windows, the per-partition high marks and the
updated windows published as JSON messages.  A batch reads only the tables of
the batch before it.  Closed windows are read again only when rides of a log
partition that joined late fall into them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType, TimestampType)

from hackney.functions.numeric import merge_moments, moment_parts
from hackney.operators.scans import prefix_max_before
from hackney.session import job_state_dir, run_stamp
from hackney.sources.dimensions import read_zones
from hackney.streaming.batches import run_with_ticks, start_batches
from hackney.streaming.keys import on_watch_list, with_borough
from hackney.streaming.messages import YELLOW_TOPIC, stream_messages, valid_trips
from hackney.streaming.state import BatchStore

WINDOW_SECONDS = 300
EXPIRY_SECONDS = 360
METRICS = (("distance", "trip_distance"), ("fare", "fare_amount"), ("passengers", "passenger_count"))


@dataclass(frozen=True)
class WindowSpec:
    """Which key and event time a window-statistics stream uses."""

    name: str
    key: str
    key_type: DataType
    time_col: str
    time_type: DataType
    late_rule: bool
    entity_type: str


BY_BOROUGH = WindowSpec("window_stats_borough", "borough", StringType(), "pickup_datetime",
                        TimestampNTZType(), True, "borough")
BY_LOCATION = WindowSpec("window_stats_location", "location_id", IntegerType(), "pickup_datetime",
                         TimestampNTZType(), True, "location")
BY_MESSAGE_TIME = WindowSpec("window_stats_message_time", "borough", StringType(), "timestamp",
                             TimestampType(), False, "borough")


def _sums_schema(spec: WindowSpec) -> StructType:
    fields = [StructField("window_start", spec.time_type, True),
              StructField(spec.key, spec.key_type, True), StructField("n", LongType(), True)]
    parts = StructType([StructField("n", LongType(), True), StructField("mean", DoubleType(), True),
                        StructField("spread", DoubleType(), True)])
    return StructType(fields + [StructField(m, parts, True) for m, _ in METRICS])


def _marks_schema(spec: WindowSpec) -> StructType:
    return StructType([StructField("topic", StringType(), True),
                       StructField("partition", IntegerType(), True),
                       StructField("max_time", spec.time_type, True),
                       StructField("closed_to", spec.time_type, True)])


def _seconds(n: int) -> Column:
    return F.expr(f"INTERVAL {n} SECONDS")


def _events(batch: DataFrame, spec: WindowSpec) -> DataFrame:
    """Valid yellow-topic events with event time ``_t``, window start and key."""
    ev = valid_trips(batch, YELLOW_TOPIC)
    t = F.col(spec.time_col)
    if spec.time_type == TimestampType():
        t = t.cast("timestamp")
    ev = ev.withColumn("_t", t).where(F.col("_t").isNotNull())
    return ev.withColumn("window_start", F.window("_t", f"{WINDOW_SECONDS} seconds").start)


def _keyed(ev: DataFrame, spec: WindowSpec, zones: DataFrame) -> DataFrame:
    if spec.key == "borough":
        return with_borough(ev, zones)
    return ev.where(on_watch_list()).withColumn("location_id", F.col("pu_location_id"))


def _partials(ev: DataFrame, spec: WindowSpec) -> DataFrame:
    return ev.groupBy("window_start", spec.key).agg(
        F.count(F.lit(1)).alias("n"), *[moment_parts(F.col(c).cast("double")).alias(m) for m, c in METRICS])


def _merge(frames: DataFrame, spec: WindowSpec) -> DataFrame:
    """One row per window and key; each has at most one part per micro-batch that touched it."""
    return frames.groupBy("window_start", spec.key).agg(
        F.sum("n").alias("n"), *[merge_moments(F.collect_list(m)).alias(m) for m, _ in METRICS]).select(
        *_sums_schema(spec).fieldNames())


def moments(sums: DataFrame, spec: WindowSpec) -> DataFrame:
    """Window rows with ride count, means and population deviations."""
    cols = [F.col("window_start"), (F.col("window_start") + _seconds(WINDOW_SECONDS)).alias("window_end"),
            F.col(spec.key), F.col("n").alias("rides")]
    for m, _ in METRICS:
        n, mean, spread = (F.col(f"{m}.{part}") for part in ("n", "mean", "spread"))
        cols += [F.when(n > 0, mean).alias(f"mean_{m}"), F.when(n > 0, F.sqrt(spread / n)).alias(f"std_{m}")]
    return sums.select(*cols)


class WindowStatsStream:
    """A restartable tumbling-window statistics stream for one :class:`WindowSpec`."""

    def __init__(self, spark: SparkSession, tables_dir: str, spec: WindowSpec,
                 state_dir: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.spec = spec
        self.state_dir = state_dir or job_state_dir(spark, spec.name)
        self.store = BatchStore(spark, f"{self.state_dir}/store")
        self.zones = read_zones(spark, tables_dir)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch into the window state (skipped when already committed)."""
        if self.store.is_committed(batch_id):
            return
        spec, store = self.spec, self.store
        events = _events(batch, spec).persist()
        ev = events
        marks_prev = store.read_latest("marks", _marks_schema(spec), before=batch_id)
        if spec.late_rule:
            ev = prefix_max_before(ev, ["topic", "partition"], "offset", "_t", "_m_batch")
            prev = F.broadcast(marks_prev.select("topic", "partition", F.col("max_time").alias("_m_prev")))
            ev = ev.join(prev, ["topic", "partition"], "left")
            high = F.greatest(F.col("_m_batch"), F.col("_m_prev"))
            window_end = F.col("window_start") + _seconds(WINDOW_SECONDS)
            ev = ev.where(high.isNull() | (window_end > high - _seconds(EXPIRY_SECONDS)))
        marks = (marks_prev.unionByName(
            events.groupBy("topic", "partition").agg(F.max("_t").alias("max_time")), allowMissingColumns=True)
            .groupBy("topic", "partition").agg(F.max("max_time").alias("max_time"), F.max("closed_to").alias("closed_to")))
        partial = _partials(_keyed(ev, spec, self.zones), spec)
        active_prev = store.read_latest("active", _sums_schema(spec), before=batch_id)
        merged = _merge(active_prev.unionByName(partial.select(*_sums_schema(spec).fieldNames())), spec)
        merged = merged.persist()
        # The lowest partition mark, as text so no Python time zone touches it.
        low_mark = marks.agg(F.date_format(F.min("max_time"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        if low_mark is None:
            closing = F.lit(False)
        else:
            threshold = F.lit(low_mark).cast(spec.time_type) - _seconds(EXPIRY_SECONDS)
            closing = (F.col("window_start") + _seconds(WINDOW_SECONDS)) <= threshold
            marks = marks.withColumn("closed_to", F.greatest("closed_to", threshold))
        touched = merged.join(partial.select("window_start", spec.key), ["window_start", spec.key], "left_semi")
        whole = self._with_closed_parts(touched.select(*_sums_schema(spec).fieldNames()), marks_prev)
        tables = {"active": merged.where(~closing), "closed": merged.where(closing), "marks": marks,
                  "updates": publishable(moments(whole, spec), spec), "current": newest_windows(merged, spec)}
        store.commit(batch_id, tables, {"updates": "json"})
        merged.unpersist()
        events.unpersist()

    def _with_closed_parts(self, touched: DataFrame, marks: DataFrame) -> DataFrame:
        """``touched`` windows, those closed by an earlier batch together with their earlier rides."""
        window_end = F.col("window_start") + _seconds(WINDOW_SECONDS)
        late = touched.where(window_end <= marks.select(F.max("closed_to")).scalar())
        oldest = late.agg(F.date_format(F.min("window_start"), "yyyy-MM-dd HH:mm:ss")).first()[0]
        if oldest is None:
            return touched
        earlier = (self.store.read_all("closed", _sums_schema(self.spec))
                   .where(F.col("window_start") >= F.lit(oldest).cast(self.spec.time_type))
                   .join(late.select("window_start", self.spec.key), ["window_start", self.spec.key], "left_semi"))
        return _merge(touched.unionByName(earlier), self.spec)

    def start(self, max_files_per_trigger: int | None = None, trigger_seconds: int | None = None) -> StreamingQuery:
        """Start the stream: over all available messages, or live with a batch every ``trigger_seconds``."""
        stream = stream_messages(self.spark, self.tables_dir, max_files_per_trigger)
        return start_batches(stream, self.process, f"{self.state_dir}/checkpoint", trigger_seconds)

    def run(self, max_files_per_trigger: int | None = None) -> "WindowStatsStream":
        """Process every available message, then stop."""
        self.start(max_files_per_trigger).awaitTermination()
        return self

    def current(self) -> DataFrame:
        """The newest window of every key, as of the last finished batch."""
        return moments(self.store.read_latest("current", _sums_schema(self.spec)), self.spec)

    def final(self) -> DataFrame:
        """Every window's statistics: closed windows plus those still active."""
        schema = _sums_schema(self.spec)
        closed = self.store.read_all("closed", schema)
        active = self.store.read_latest("active", schema)
        return moments(_merge(closed.unionByName(active), self.spec), self.spec).orderBy(
            "window_start", self.spec.key)


MESSAGE_SCHEMA_FIELDS = ("emitted_at", "entity_type", "entity_name", "entity_id", "window_start", "count",
                         "mean_distance", "std_distance", "mean_fare", "std_fare", "mean_passengers",
                         "std_passengers")


def publishable(stats: DataFrame, spec: WindowSpec) -> DataFrame:
    """Window rows in the statistics message layout, stamped with the sending time."""
    if spec.key == "borough":
        name, ident = F.col("borough"), F.lit(None).cast("int")
    else:
        name, ident = F.lit(None).cast("string"), F.col("location_id").cast("int")
    return stats.select(F.current_timestamp().alias("emitted_at"), F.lit(spec.entity_type).alias("entity_type"),
                        name.alias("entity_name"), ident.alias("entity_id"), "window_start",
                        F.col("rides").alias("count"), *[f"{p}_{m}" for m, _ in METRICS for p in ("mean", "std")])


def newest_windows(sums: DataFrame, spec: WindowSpec) -> DataFrame:
    """The newest window of every key."""
    newest = F.max_by(F.struct(*sums.columns), F.col("window_start"))
    return sums.groupBy(F.col(spec.key).alias("_key")).agg(newest.alias("w")).select("w.*")


def report_lines(stats: DataFrame, spec: WindowSpec) -> DataFrame:
    """Window statistics as report lines to two decimals; a missing value reads ``NaN``."""
    line = F.format_string(
        "%s %s window %s: rides=%d distance=%.2f±%.2f fare=%.2f±%.2f passengers=%.2f±%.2f",
        F.lit(spec.entity_type), F.col(spec.key).cast("string"), F.col("window_start").cast("string"),
        F.col("rides"), *[F.coalesce(F.col(f"{p}_{m}"), F.lit(float("nan")))
                          for m, _ in METRICS for p in ("mean", "std")])
    return stats.select(F.lit(spec.entity_type).alias("entity_type"), F.col(spec.key).cast("string").alias("entity"),
                        "window_start", "rides", line.alias("line"))


def window_stats_by_borough(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per pickup borough and 5-minute pickup window: rides and moments, late events dropped."""
    return WindowStatsStream(spark, tables_dir, BY_BOROUGH, state_dir).run().final()


def window_stats_by_location(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per watch-list pickup zone and 5-minute pickup window: rides and moments."""
    return WindowStatsStream(spark, tables_dir, BY_LOCATION, state_dir).run().final()


def window_stats_by_message_time(spark: SparkSession, tables_dir: str,
                                 state_dir: str | None = None) -> DataFrame:
    """Per borough and 5-minute window of the log append time: rides and moments."""
    return WindowStatsStream(spark, tables_dir, BY_MESSAGE_TIME, state_dir).run().final()


_PUBLISHED_SCHEMA = StructType([
    StructField("emitted_at", TimestampType(), True), StructField("entity_type", StringType(), True),
    StructField("entity_name", StringType(), True), StructField("entity_id", IntegerType(), True),
    StructField("window_start", TimestampNTZType(), True), StructField("count", LongType(), True),
    *[StructField(f"{p}_{m}", DoubleType(), True) for m, _ in METRICS for p in ("mean", "std")]])


def publish_window_stats(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Statistics messages of boroughs and watch-list zones, last message per key and window.

    Each micro-batch sends one JSON message per window it updated; a later
    message for the same entity and window replaces the earlier one.  With the
    same ``state_dir`` a later run continues after the messages already read.
    """
    frames = []
    for spec in (BY_BOROUGH, BY_LOCATION):
        stream = WindowStatsStream(spark, tables_dir, spec, f"{state_dir}/{spec.name}" if state_dir else None).run()
        msgs = stream.store.read_all("updates", _PUBLISHED_SCHEMA, fmt="json")
        frames.append(msgs.withColumn("_batch", F.regexp_extract(F.input_file_name(), r"batch=(\d+)", 1)
                                      .cast("long")))
    msgs = frames[0].unionByName(frames[1])
    key = ["entity_type", "entity_name", "entity_id", "window_start"]
    latest = msgs.groupBy(*key).agg(F.max_by(F.struct(*[c for c in _PUBLISHED_SCHEMA.fieldNames()
                                                        if c not in key]), F.col("_batch")).alias("m"))
    return latest.select("m.emitted_at", *key, "m.count",
                         *[f"m.{p}_{m}" for m, _ in METRICS for p in ("mean", "std")]).select(
        *MESSAGE_SCHEMA_FIELDS)


_REPORT_SCHEMA = StructType([
    StructField("reported_at", TimestampType(), True), StructField("entity_type", StringType(), True),
    StructField("entity", StringType(), True), StructField("window_start", TimestampNTZType(), True),
    StructField("rides", LongType(), True), StructField("line", StringType(), True)])


def current_window_report(spark: SparkSession, tables_dir: str, every_seconds: int | None = None,
                          run_seconds: float | None = None, state_dir: str | None = None) -> DataFrame:
    """Print the current window of each borough and watch-list zone that has data, again and again.

    Live, ``every_seconds=30`` prints a report every 30 seconds, with or without
    new rides, until ``run_seconds`` have passed.  By default the available
    messages are processed and reported once.  Returns all reports of the run.
    """
    state = state_dir or job_state_dir(spark, "current_window_report")
    streams = [WindowStatsStream(spark, tables_dir, spec, f"{state}/{spec.name}") for spec in (BY_BOROUGH, BY_LOCATION)]
    reports = f"{state}/reports-{run_stamp()}"

    def report() -> None:
        lines = [report_lines(s.current(), s.spec) for s in streams]
        now = lines[0].unionByName(lines[1]).select(F.current_timestamp().alias("reported_at"), "*")
        # One line for each borough and watched zone.
        rows = now.orderBy("entity_type", "entity").collect()
        for row in rows:
            print(row.line)
        spark.createDataFrame(rows, _REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(reports)

    run_with_ticks([s.start(trigger_seconds=every_seconds and 1) for s in streams], report, every_seconds, run_seconds)
    return spark.read.schema(_REPORT_SCHEMA).parquet(reports).orderBy("reported_at", "entity_type", "entity")
