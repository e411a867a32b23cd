"""Trip message logs: stream sources and decoding.

Messages are rows of (topic, partition, offset, timestamp, key, value) as a
message broker delivers them; ``value`` is UTF-8 JSON.  Two topics carry
trips: ``trips-yellow`` (yellow rides with passenger count and payment type)
and ``trips-combined`` (yellow and high-volume rides tagged by source).

Decoding is all native column expressions: ``from_json`` with a declared
schema, then validity checks.  A message is valid when its value is a JSON
object whose pickup and drop-off are ``yyyy-MM-dd HH:mm:ss`` text and whose
zone ids are JSON integers; anything else is quarantined with its raw value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from hackney.functions.numeric import nan_to_null
from hackney.sources.tables import stream_table, table_path

YELLOW_TOPIC = "trips-yellow"
COMBINED_TOPIC = "trips-combined"

MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType(), True), StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True), StructField("timestamp", TimestampNTZType(), True),
    StructField("key", StringType(), True), StructField("value", StringType(), True)])

# Fields of both topics' payloads; numbers are read as double and cast
# afterwards, so ``1.0`` passengers gives 1 rather than NULL.
PAYLOAD_SCHEMA = StructType([
    StructField("pickup_datetime", StringType(), True),
    StructField("dropoff_datetime", StringType(), True),
    StructField("PULocationID", IntegerType(), True),
    StructField("DOLocationID", IntegerType(), True),
    StructField("trip_distance", DoubleType(), True),
    StructField("fare_amount", DoubleType(), True),
    StructField("source", StringType(), True),
    StructField("distance", DoubleType(), True),
    StructField("base_fare", DoubleType(), True),
    StructField("passenger_count", DoubleType(), True),
    StructField("payment_type", DoubleType(), True)])

DECODED_COLUMNS = ("topic", "partition", "offset", "pickup_datetime", "dropoff_datetime",
                   "pu_location_id", "do_location_id", "trip_distance", "fare_amount",
                   "passenger_count", "payment_type", "source")

_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp without zone; NULL otherwise."""
    def part(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.when(text.rlike(_TS_PATTERN), F.try_make_timestamp_ntz(
        part(1, 4), part(6), part(9), part(12), part(15), part(18).cast("decimal(16,6)")))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log as a batch table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "ride_messages"))


def stream_messages(spark: SparkSession, tables_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of files, read from the earliest file.

    The log may be a folder of files (new files are picked up as they land)
    or a single file; the stream's checkpoint remembers which files were
    read, so a restarted stream neither loses nor repeats messages.
    """
    return stream_table(spark, tables_dir, "ride_messages", MESSAGE_SCHEMA, max_files_per_trigger)


def stream_kafka(spark: SparkSession, servers: str, topics: str) -> DataFrame:
    """The same message rows from Kafka, from the earliest offset (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", "earliest").load())
    return raw.select("topic", "partition", "offset",
                      F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                      F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, key: str | None = None) -> None:
    """Send a DataFrame of JSON ``value`` strings to a topic (needs the Kafka connector)."""
    cols = [F.col("value").cast("string").alias("value")]
    if key:
        cols.append(F.col(key).cast("string").alias("key"))
    (messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def decode(messages: DataFrame) -> DataFrame:
    """Typed trip fields of every message plus ``is_valid``.

    ``trip_distance`` and ``fare_amount`` come from ``distance`` and
    ``base_fare`` on the yellow topic; passenger count and payment type are
    yellow-only, source is combined-only.  NaN and non-numeric numbers are NULL.
    """
    # Strict about quoting (a Python-style dict is not JSON); NaN stays readable
    # because the yellow topic sends it for missing passenger counts.
    # Read as the only element of an array, text after the object makes it invalid.
    listed = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), ArrayType(PAYLOAD_SCHEMA), {"allowSingleQuotes": "false"})
    yellow = F.col("topic") == YELLOW_TOPIC
    # As a generated column the payload is parsed once a message. A filter on a computed
    # column would be moved below it and parse the text again for every field it looks at.
    parsed = (messages.select("*", F.explode_outer(F.array(listed)).alias("_listed"))
              .withColumn("_j", F.when(F.size("_listed") == 1, F.get("_listed", F.lit(0)))))
    pickup = parse_wall_clock(F.col("_j.pickup_datetime"))
    dropoff = parse_wall_clock(F.col("_j.dropoff_datetime"))
    out = parsed.select(
        "topic", "partition", "offset", "timestamp", "value",
        pickup.alias("pickup_datetime"), dropoff.alias("dropoff_datetime"),
        F.col("_j.PULocationID").alias("pu_location_id"),
        F.col("_j.DOLocationID").alias("do_location_id"),
        nan_to_null(F.when(yellow, F.col("_j.distance")).otherwise(F.col("_j.trip_distance")))
        .alias("trip_distance"),
        nan_to_null(F.when(yellow, F.col("_j.base_fare")).otherwise(F.col("_j.fare_amount")))
        .alias("fare_amount"),
        F.when(yellow, nan_to_null(F.col("_j.passenger_count")).try_cast("int")).alias("passenger_count"),
        F.when(yellow, nan_to_null(F.col("_j.payment_type")).try_cast("int")).alias("payment_type"),
        F.when(~yellow, F.col("_j.source")).alias("source"))
    valid = (F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
             & F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return out.withColumn("is_valid", F.coalesce(valid, F.lit(False)))


def valid_trips(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Decoded valid messages (optionally of one topic), with the log timestamp."""
    df = decode(messages).where(F.col("is_valid"))
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.select(*DECODED_COLUMNS, "timestamp")


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: their coordinates and raw value."""
    return decode(messages).where(~F.col("is_valid")).select(
        "topic", "partition", "offset", "timestamp", "value")
