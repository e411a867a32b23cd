"""Online k-means over the yellow trip stream.

Rides are numbered in order of arrival.  After every 2,000 of them each ride of
that stretch goes to its nearest centre, and each centre moves to the
count-weighted mean of its old position and its new rides,
``(c*n + s) / (n + m)``.  A shorter tail waits for the next micro-batch.

Every update depends on the one before, but the rides need not pass one by one.
A ride whose nearest centre leads by more than twice a certain slack keeps that
centre as long as no centre has moved further than the slack.  So Spark sums such
rides per update and centre, for many updates at once.  Only these sums and the
few open rides are replayed in order, up to the update where a centre has moved too
far; the next pass begins there.  The result is that of the plain sequence.

Centres, counts and waiting rides are versioned per micro-batch, so a replayed
micro-batch changes nothing.  Each version of the centres is also sent as a
message, once, even if the job stops between updating and sending.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType, TimestampNTZType

from hackney.plans.replay import number_rows
from hackney.session import job_state_dir
from hackney.sources.files import read_if_written
from hackney.sources.trips import DOUBLE, INT, LONG, STRING, TS, schema
from hackney.streaming.batches import start_batches
from hackney.streaming.messages import YELLOW_TOPIC, stream_messages, valid_trips
from hackney.streaming.state import BatchStore

RIDES_PER_UPDATE = 2000
CLUSTERS = 8
FEATURES = ("trip_distance", "fare_amount", "passenger_count")
ARRIVAL = ("read", "partition", "offset")

RIDE_SCHEMA = schema(("read", LONG), ("partition", INT), ("offset", LONG), ("pickup_datetime", TS), *[(f, DOUBLE) for f in FEATURES])
MODEL_SCHEMA = StructType([StructField("batch_no", LongType()), StructField("rides_seen", LongType()),
                           StructField("last_pickup", TimestampNTZType()), StructField("centroids", ArrayType(ArrayType(DoubleType()))),
                           StructField("counts", ArrayType(LongType()))])
CENTROID_MESSAGE_SCHEMA = schema(("batch_no", LONG), ("value", STRING))

#: Most open rides that one pass brings to the driver; at least those of one update.
_OPEN_RIDES = 20_000
_MOST_UPDATES = 512


class Centres(NamedTuple):
    """Positions and the number of rides that each centre has received."""

    positions: np.ndarray
    counts: np.ndarray

    def moved(self, received: np.ndarray, sums: np.ndarray) -> Centres:
        counts = self.counts + received
        positions = (self.positions * self.counts[:, None] + sums) / np.maximum(counts, 1)[:, None]
        return Centres(np.where(received[:, None] > 0, positions, self.positions), counts)


def first_centres(rides: DataFrame, clusters: int) -> Centres:
    """The first different rides; the last one repeats if there are too few."""
    rows = rides.groupBy(*FEATURES).agg(F.min("seq").alias("seq")).orderBy("seq").limit(clusters).collect()
    positions = [[r[f] for f in FEATURES] for r in rows]
    return Centres(np.array(positions + positions[-1:] * (clusters - len(positions))), np.zeros(clusters, np.int64))


def _with_nearest(rides: DataFrame, centres: Centres, slack: float) -> DataFrame:
    """Add each ride's nearest centre (ties to the lower number), and whether another may be nearer once centres have moved by ``slack``."""
    squares = ", ".join(" + ".join(f"power({f} - {float(x)!r}D, 2)" for f, x in zip(FEATURES, position)) for position in centres.positions)
    # Generated once a ride, so that a filter on what follows doesn't compute the distances again.
    ranked = rides.selectExpr("*", f"explode(array(array({squares}))) AS squares").selectExpr("*", "sort_array(squares) AS ordered")
    return ranked.selectExpr(*rides.columns, "array_position(squares, ordered[0]) - 1 AS centre",
                             f"sqrt(get(ordered, 1)) - sqrt(ordered[0]) <= {2 * slack!r}D AS open")


def update_centres(rides: DataFrame, centres: Centres, updates: int, rides_per_update: int) -> list[Centres]:
    """The centres after each of the ``updates`` stretches of ``rides`` (``seq`` from 0, features)."""
    rides = rides.withColumn("stretch", F.floor(F.col("seq") / rides_per_update))
    found: list[Centres] = []
    span, slack = 1, 0.05
    while len(found) < updates:
        begin, end = len(found), min(len(found) + span, updates)
        near = _with_nearest(rides.where((F.col("seq") >= begin * rides_per_update) & (F.col("seq") < end * rides_per_update)), centres, slack)
        most = max(_OPEN_RIDES, rides_per_update) + 1
        single = near.where("open").select("stretch", "seq", *FEATURES).orderBy("seq").limit(most).collect()
        complete = end if len(single) < most else single[-1]["stretch"]
        received = np.zeros((end - begin, len(centres.counts)), np.int64)
        sums = np.zeros((*received.shape, len(FEATURES)))
        for r in near.where("NOT open").groupBy("stretch", "centre").agg(F.count("*").alias("n"), *[F.sum(f).alias(f) for f in FEATURES]).collect():
            received[r["stretch"] - begin, r["centre"]] = r["n"]
            sums[r["stretch"] - begin, r["centre"]] = [r[f] for f in FEATURES]
        open_rides = defaultdict(list)
        for r in single:
            open_rides[r["stretch"]].append([r[f] for f in FEATURES])

        start = centres.positions
        while len(found) < complete and np.linalg.norm(centres.positions - start, axis=1).max() <= slack:
            at = len(found) - begin
            x = np.array(open_rides[len(found)]).reshape(-1, len(FEATURES))
            nearest = ((x[:, None] - centres.positions) ** 2).sum(axis=2).argmin(axis=1)
            np.add.at(received[at], nearest, 1)
            np.add.at(sums[at], nearest, x)
            centres = centres.moved(received[at], sums[at])
            found.append(centres)
        if len(found) == end:
            span = min(2 * span, _MOST_UPDATES)
        else:
            slack = slack / 2 if len(found) == complete else slack * 2
    return found


class OnlineKMeansStream:
    """Keeps ``clusters`` centres up to date; a run with the same ``state_dir`` continues where the last one stopped."""

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                 rides_per_update: int = RIDES_PER_UPDATE, clusters: int = CLUSTERS):
        self.spark = spark
        self.tables_dir = tables_dir
        self.rides_per_update = rides_per_update
        self.clusters = clusters
        self.state_dir = state_dir or job_state_dir(spark, "online_kmeans")
        self.store = BatchStore(spark, f"{self.state_dir}/store")
        self.topic = f"{self.state_dir}/kmeans_centroids"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.store.is_committed(batch_id):
            self._update(batch, batch_id)
        self.publish()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        rides = (valid_trips(batch, YELLOW_TOPIC)
                 .select(F.lit(batch_id).cast("long").alias("read"), "partition", "offset", "pickup_datetime", *[F.col(f).cast("double") for f in FEATURES])
                 .dropna(subset=list(FEATURES)))
        waiting = self.store.read_latest("waiting", RIDE_SCHEMA, before=batch_id)
        # Every pass reads a range of ``seq``; kept in memory or on local disk, it is numbered once.
        numbered = number_rows(waiting.unionByName(rides), list(ARRIVAL)).persist()
        model = self.store.read_latest("model", MODEL_SCHEMA, before=batch_id).collect()
        done = model[0]["batch_no"] if model else 0
        updates = numbered.count() // self.rides_per_update
        made = []
        if updates:
            centres = (Centres(np.array(model[0]["centroids"]), np.array(model[0]["counts"])) if model
                       else first_centres(numbered.where(F.col("seq") < self.rides_per_update), self.clusters))
            last = numbered.where((F.col("seq") + 1) % self.rides_per_update == 0).orderBy("seq").select("pickup_datetime").limit(updates).collect()
            made = [(n, n * self.rides_per_update, r["pickup_datetime"], c.positions.tolist(), c.counts.tolist()) for n, r, c in
                    zip(range(done + 1, done + updates + 1), last, update_centres(numbered, centres, updates, self.rides_per_update))]
        self.store.commit(batch_id, {
            "batches": self.spark.createDataFrame(made, MODEL_SCHEMA),
            "model": self.spark.createDataFrame(made[-1:] or [tuple(m) for m in model], MODEL_SCHEMA),
            "waiting": numbered.where(F.col("seq") >= updates * self.rides_per_update).select(*RIDE_SCHEMA.fieldNames())})
        numbered.unpersist()

    def publish(self) -> None:
        """Send every version of the centres that the topic doesn't hold yet, as one file that appears as a whole."""
        message = F.to_json(F.struct(F.date_format("last_pickup", "yyyy-MM-dd HH:mm:ss").alias("timestamp"), "centroids"))
        sent = self.published().agg(F.coalesce(F.max("batch_no"), F.lit(0))).first()[0]
        due = self.centroids().where(F.col("batch_no") > sent).select("batch_no", message.alias("value"))
        if not due.isEmpty():
            due.coalesce(1).write.mode("append").parquet(self.topic)

    def published(self) -> DataFrame:
        """The messages sent so far."""
        return read_if_written(self.spark, self.topic, CENTROID_MESSAGE_SCHEMA)

    def run(self, max_files_per_trigger: int | None = None, trigger_seconds: int | None = None) -> OnlineKMeansStream:
        """Use all available rides, or keep going live every ``trigger_seconds``."""
        stream = stream_messages(self.spark, self.tables_dir, max_files_per_trigger)
        start_batches(stream, self.process, f"{self.state_dir}/checkpoint", trigger_seconds).awaitTermination()
        return self

    def centroids(self) -> DataFrame:
        return (self.store.read_all("batches", MODEL_SCHEMA)
                .select("batch_no", "rides_seen", "last_pickup", "centroids").orderBy("batch_no"))


def online_kmeans_centroids(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Centres after every 2,000 yellow-topic rides, also published as JSON messages."""
    return OnlineKMeansStream(spark, tables_dir, state_dir).run().centroids()
