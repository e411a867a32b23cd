"""Pass every ride of the message log on once, although the log delivers some messages again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from hackney.session import job_state_dir
from hackney.sources.trips import INT, STRING, TS, schema
from hackney.streaming.batches import start_batches
from hackney.streaming.decode import DECODED_SCHEMA
from hackney.streaming.messages import DECODED_COLUMNS, decode, stream_messages
from hackney.streaming.state import BatchStore

#: A message is remembered until its partition's log is this much further.
REMEMBERED = "INTERVAL 1 HOUR"
_SAME = ["topic", "partition", "digest"]
_SEEN_SCHEMA = StructType([*schema(("topic", STRING), ("partition", INT)).fields, StructField("digest", BinaryType()), StructField("timestamp", TS)])


def first_deliveries(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Valid decoded ``messages`` without those that repeat an earlier value of their partition, here or in ``seen``."""
    valid = decode(messages).where("is_valid").withColumn("digest", F.unhex(F.sha2("value", 256)))
    row = F.struct(*DECODED_COLUMNS[2:], "timestamp")
    first = valid.groupBy(*_SAME).agg(F.min_by(row, "offset").alias("row")).select(*_SAME, "row.*")
    return first.join(seen.select(*_SAME), _SAME, "left_anti")


def still_remembered(seen: DataFrame, new: DataFrame) -> DataFrame:
    """The messages that a later one may still repeat, so memory doesn't grow with the log."""
    every = seen.unionByName(new.select(*_SEEN_SCHEMA.fieldNames()))
    ends = every.groupBy("topic", "partition").agg(F.max("timestamp").alias("end"))
    # One row per partition of the log.
    return every.join(F.broadcast(ends), ["topic", "partition"]).where(f"timestamp >= end - {REMEMBERED}").drop("end")


def run_delivery(spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None,
                 trigger_seconds: int | None = None) -> BatchStore:
    """Deliver all available messages, or go on live every ``trigger_seconds``; the store's table ``rides`` holds them.

    Rides and remembered messages of a micro-batch appear together, so a restart
    with the same ``state_dir`` neither loses nor repeats a ride.
    """
    state = state_dir or job_state_dir(spark, "deliver_rides_once")
    store = BatchStore(spark, f"{state}/store")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        seen = store.read_latest("seen", _SEEN_SCHEMA, before=batch_id)
        new = first_deliveries(batch, seen).persist()
        store.commit(batch_id, {"rides": new.select(*DECODED_COLUMNS), "seen": still_remembered(seen, new).select(*_SEEN_SCHEMA.fieldNames())})
        new.unpersist()

    start_batches(stream_messages(spark, tables_dir, max_files_per_trigger), deliver, f"{state}/checkpoint", trigger_seconds).awaitTermination()
    return store


def deliver_rides_once(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed rows of every valid trip message, without redelivered ones."""
    return run_delivery(spark, tables_dir, state_dir).read_all("rides", DECODED_SCHEMA)
