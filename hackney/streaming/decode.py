"""The decoding stream: typed trip rows out, undecodable messages quarantined.

Each micro-batch is parsed once and written to both tables under one commit
entry, so a restart neither loses nor repeats a message and readers only see
finished batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.session import job_state_dir
from hackney.sources.trips import DOUBLE, INT, LONG, STRING, TS, schema
from hackney.streaming.batches import start_batches
from hackney.streaming.messages import DECODED_COLUMNS, decode, stream_messages
from hackney.streaming.state import BatchStore

DECODED_SCHEMA = schema(
    ("topic", STRING), ("partition", INT), ("offset", LONG), ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("pu_location_id", INT), ("do_location_id", INT), ("trip_distance", DOUBLE), ("fare_amount", DOUBLE),
    ("passenger_count", INT), ("payment_type", INT), ("source", STRING))
QUARANTINE_SCHEMA = schema(("topic", STRING), ("partition", INT), ("offset", LONG), ("timestamp", TS), ("value", STRING))


def run_decoder(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> BatchStore:
    """Decode every available message into the tables ``decoded`` and ``quarantine`` of the returned store."""
    state = state_dir or job_state_dir(spark, "decode_ride_messages")
    store = BatchStore(spark, f"{state}/store")

    def split(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        messages = decode(batch).persist()
        store.commit(batch_id, {"decoded": messages.where("is_valid").select(*DECODED_COLUMNS),
                                "quarantine": messages.where("NOT is_valid").select(*QUARANTINE_SCHEMA.fieldNames())})
        messages.unpersist()

    start_batches(stream_messages(spark, tables_dir, max_files_per_trigger), split, f"{state}/checkpoint").awaitTermination()
    return store


def decode_ride_messages(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Typed rows of every valid trip message of both topics, redeliveries kept."""
    return run_decoder(spark, tables_dir, state_dir).read_all("decoded", DECODED_SCHEMA)


def quarantined_messages(store: BatchStore) -> DataFrame:
    """The messages that :func:`run_decoder` could not decode, with their raw value."""
    return store.read_all("quarantine", QUARANTINE_SCHEMA)
