"""Replay source for the live statistics: cleaned 2021 trips as ordered messages.

``combined_trips`` puts cleaned 2021 high-volume and yellow rides into one
shape; ``publish_trip_messages`` numbers them in a total order and writes
them as JSON messages in pages of 100,000, resuming after the last
completed page when restarted.

Numbering is distributed: after a global sort (range partitioning), each
row's position is its partition's starting offset plus its index within
the partition.  Only the per-partition row counts (one row per partition)
are combined on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hackney.functions.time import year_range_filter
from hackney.plans.cleaning import TYPED_TRIPS_SQL, cleaned
from hackney.session import new_output_dir, run_stamp, shared_dir
from hackney.sources.files import read_if_written
from hackney.sources.trips import HVFHV, YELLOW, read_service

SOURCE_TAGS = {"hvfhv": "High Volume For Hire", "yellow": "Yellow Taxi"}
PAGE_ROWS = 100_000
MESSAGE_ORDER = ("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                 "trip_distance", "fare_amount", "source")


def combined_trips(spark: SparkSession, tables_dir: str, year: int = 2021) -> DataFrame:
    """Cleaned high-volume and recent yellow rides of ``year`` in one shape, tagged by source."""
    hv = cleaned(spark, tables_dir, HVFHV).where(year_range_filter("pickup_datetime", year, year))
    yl = cleaned(spark, tables_dir, YELLOW, tables=("yellow_trips",)).where(
        year_range_filter("tpep_pickup_datetime", year, year))
    hv = hv.select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
                   F.col("trip_miles").alias("trip_distance"),
                   F.col("base_passenger_fare").alias("fare_amount"),
                   F.lit(SOURCE_TAGS["hvfhv"]).alias("source"))
    yl = yl.select(F.col("tpep_pickup_datetime").alias("pickup_datetime"),
                   F.col("tpep_dropoff_datetime").alias("dropoff_datetime"), "PULocationID",
                   "DOLocationID", "trip_distance", "fare_amount",
                   F.lit(SOURCE_TAGS["yellow"]).alias("source"))
    return hv.unionByName(yl)


def combine_stream_source(spark: SparkSession, tables_dir: str, table: str = "combined_trip_source",
                          out_dir: str | None = None) -> DataFrame:
    """Save the replay source, sorted by pickup, as a named table and return it.

    Each run writes its files to a folder of its own, below ``out_dir`` if given,
    and points the table there.
    """
    path = f"{out_dir}/{run_stamp()}" if out_dir else new_output_dir(spark, table)
    (combined_trips(spark, tables_dir).orderBy("pickup_datetime").write
     .option("path", path).mode("overwrite").saveAsTable(table))
    return spark.table(table).orderBy("pickup_datetime")


def number_rows(df: DataFrame, order: list, out: str = "seq") -> DataFrame:
    """Add a 0-based position in ``order`` without a single-partition window.

    The sorted rows are checkpointed first (to the shared checkpoint
    folder), so the counting pass and the numbering pass see the same
    partitions even if an executor is lost in between.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()).checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    numbered = ordered.join(F.broadcast(starts), "_pid")
    return numbered.withColumn(out, (F.col("_start") + F.col("_mono") - F.col("_first")).cast("long")).drop(
        "_pid", "_mono", "_first", "_start")


def trip_message(cols=MESSAGE_ORDER):
    """The JSON value of one trip message; times as ``yyyy-MM-dd HH:mm:ss``, NULL as null."""
    fields = []
    for c in cols:
        v = F.col(c)
        if c in ("pickup_datetime", "dropoff_datetime"):
            v = F.date_format(v, "yyyy-MM-dd HH:mm:ss")
        fields.append(v.alias(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


MESSAGE_SCHEMA = StructType([StructField("seq", LongType(), False), StructField("value", StringType(), True)])


COMMIT_SCHEMA = StructType([StructField("first_page", LongType(), False), StructField("end_page", LongType(), False),
                            StructField("path", StringType(), False)])


def publish_pages(spark: SparkSession, rows: DataFrame, order: Sequence[str], value: Column, root: str,
                  page_rows: int, pages_per_job: int) -> DataFrame:
    """Write ``value`` of every row below ``root``, numbered in ``order`` (NULL first), page by page.

    Messages are numbered once (into a staging table sorted by ``seq``, so a
    page range reads only its own row groups).  Pages are then written in
    order, ``pages_per_job`` per Spark job, one file per page sorted by
    ``seq``.  Every job writes a fresh folder and then adds an entry with its
    page range to ``commits``.  A rerun on the same ``root`` continues after
    the last entry, whatever a stopped job left behind and however many pages
    a job takes now, so no message is repeated or skipped.
    """
    def commit(first: int, end: int, path: str) -> None:
        spark.createDataFrame([(first, end, path)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/commits")

    def committed() -> list[tuple[int, int, str]]:
        found = read_if_written(spark, f"{root}/commits", COMMIT_SCHEMA, "json")
        return sorted(tuple(r) for r in found.collect())

    done = committed()
    if not done:
        staging = f"{root}/numbered-{run_stamp()}"
        msgs = number_rows(rows, [F.asc_nulls_first(c) for c in order]).select("seq", value.alias("value"))
        msgs.sortWithinPartitions("seq").write.parquet(staging)
        commit(-1, 0, staging)
        done = [(-1, 0, staging)]
    numbered = spark.read.schema(MESSAGE_SCHEMA).parquet(done[0][2])
    pages = -(-numbered.count() // page_rows)
    for first in range(done[-1][1], pages, pages_per_job):
        end = min(pages, first + pages_per_job)
        target = f"{root}/pages/{first:08d}-{end:08d}-{run_stamp()}"
        part = (numbered.where((F.col("seq") >= first * page_rows) & (F.col("seq") < end * page_rows))
                .withColumn("page", F.floor(F.col("seq") / page_rows)))
        part.repartition("page").sortWithinPartitions("seq").write.partitionBy("page").json(target)
        commit(first, end, target)
    written = [path for first, _, path in committed() if first >= 0]
    if not written:
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").json(written).select("seq", "value").orderBy("seq")


def publish_trip_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          page_rows: int = PAGE_ROWS, pages_per_job: int = 1000) -> DataFrame:
    """Write the replay source as time-ordered JSON messages, in pages that a restart continues."""
    return publish_pages(spark, combined_trips(spark, tables_dir), MESSAGE_ORDER, trip_message(),
                         out_dir or new_output_dir(spark, "trip_messages"), page_rows, pages_per_job)


YELLOW_ORDER = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "trip_distance",
                "fare_amount", "passenger_count", "payment_type")


def yellow_message() -> Column:
    """The JSON value of one yellow ride as the yellow topic carries it; NULL and infinite numbers are null."""
    def time(column: str) -> Column:
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss")

    def number(column: str) -> Column:
        return F.when(F.abs(column) < float("inf"), F.col(column))

    return F.to_json(F.struct(
        time("tpep_pickup_datetime").alias("pickup_datetime"), time("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "PULocationID", "DOLocationID", number("trip_distance").alias("distance"), number("fare_amount").alias("base_fare"),
        number("passenger_count").alias("passenger_count"), "payment_type"), {"ignoreNullFields": "false"})


def publish_yellow_trip_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None, year: int = 2021,
                                 page_rows: int = 1_000_000, pages_per_job: int = 100) -> DataFrame:
    """Write all yellow rides of a year, uncleaned, as time-ordered messages of the yellow topic.

    A restart on the same ``out_dir`` continues after the last completed page.
    """
    rides = read_service(spark, tables_dir, YELLOW).where(year_range_filter("tpep_pickup_datetime", year, year))
    return publish_pages(spark, rides.select(*YELLOW_ORDER), YELLOW_ORDER, yellow_message(),
                         out_dir or new_output_dir(spark, "yellow_trip_messages"), page_rows, pages_per_job)


# SQL statement of the replay source, for checks.
COMBINE_STREAM_SOURCE_SQL = TYPED_TRIPS_SQL + """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles AS trip_distance,
       base_passenger_fare AS fare_amount, 'High Volume For Hire' AS source
FROM hvfhv_clean WHERE year = 2021
UNION ALL
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount,
       'Yellow Taxi'
FROM yellow_recent_clean WHERE year = 2021
ORDER BY pickup_datetime"""
