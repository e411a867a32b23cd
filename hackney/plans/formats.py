"""File-format jobs: the footprint of one table in several formats, and an
incremental Parquet-to-CSV converter, and one set of queries on CSV and Parquet."""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from hackney.functions.time import year_range_filter
from hackney.plans.enrichment import enrich_yellow_trips
from hackney.session import new_output_dir, shared_dir
from hackney.sources.files import csv_text_times, read_csv, write_csv
from hackney.sources.tables import read_table, stream_table, table_path

FOOTPRINT_SCHEMA = StructType([StructField("format", StringType(), False),
                               StructField("rows_read_back", LongType(), False),
                               StructField("bytes", LongType(), False)])


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files below ``path`` (hidden and marker files excluded)."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return int(sizes.agg(F.sum("length")).first()[0] or 0)


def format_footprint(spark: SparkSession, tables_dir: str, year: int = 2024,
                     out_dir: str | None = None) -> DataFrame:
    """Write one year of green trips as CSV, gzip CSV, Parquet and ORC; report rows and bytes."""
    raw = read_table(spark, tables_dir, "green_trips")
    df = raw.where(year_range_filter("lpep_pickup_datetime", year, year))
    root = out_dir or new_output_dir(spark, "format_footprint")
    writers = {
        "csv": lambda p: write_csv(df, p),
        "csv_gzip": lambda p: write_csv(df, p, compression="gzip"),
        "parquet": lambda p: df.write.parquet(p),
        "orc": lambda p: df.write.orc(p),
    }
    readers = {
        "csv": lambda p: read_csv(spark, p, raw.schema),
        "csv_gzip": lambda p: read_csv(spark, p, raw.schema),
        "parquet": lambda p: spark.read.schema(raw.schema).parquet(p),
        "orc": lambda p: spark.read.schema(raw.schema).orc(p),
    }
    rows = []
    for fmt, write in writers.items():
        path = f"{root}/{fmt}"
        write(path)
        rows.append((fmt, readers[fmt](path).count(), folder_bytes(spark, path)))
    return spark.createDataFrame(rows, FOOTPRINT_SCHEMA).orderBy(F.desc("bytes"), "format")


def convert_new_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      state_dir: str | None = None, table: str = "yellow_trips") -> DataFrame:
    """Convert trip Parquet files to headed CSV, only files not converted before.

    The source folder is read as a file stream; the stream checkpoint
    records converted files, so a rerun converts only new ones and a
    restart never converts a file twice.  Without ``state_dir`` the state
    lives in a folder named after the source path, so later runs over the
    same source continue where earlier ones stopped.  Returns the CSV
    folder read back.
    """
    path = table_path(tables_dir, table)
    key = hashlib.sha1((path if "://" in path else os.path.abspath(path)).encode()).hexdigest()[:16]
    state = state_dir or f"{shared_dir(spark)}/hackney-output/convert_{table}/{key}"
    out = out_dir or f"{state}/csv"
    schema = spark.read.parquet(path).schema
    stream = stream_table(spark, tables_dir, table, schema)
    q = (csv_text_times(stream).writeStream.format("csv").option("header", "true")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("path", out).option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_csv(spark, out, schema)


COMPARED_QUERIES = {
    "Q1": "SELECT avg(trip_distance) AS value FROM {trips}",
    "Q2": """SELECT borough_pickup, borough_dropoff, count(*) AS value FROM {trips} GROUP BY ALL
             ORDER BY value DESC, borough_pickup NULLS LAST, borough_dropoff NULLS LAST LIMIT 10""",
    "Q3": "SELECT hour(tpep_pickup_datetime) AS hour, avg(tip_amount) AS value FROM {trips} GROUP BY ALL",
}

COMPARISON_SCHEMA = StructType([
    StructField("format", StringType(), False), StructField("query", StringType(), False),
    StructField("borough_pickup", StringType(), True), StructField("borough_dropoff", StringType(), True),
    StructField("hour", IntegerType(), True), StructField("value", DoubleType(), True), StructField("seconds", DoubleType(), False)])


def compare_csv_and_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean distance, busiest borough pairs and mean tip per hour from a CSV and a Parquet copy of the enriched trips.

    Both copies stay available to SQL as the views ``enriched_trips_csv`` and
    ``enriched_trips_parquet``.  ``seconds`` is the wall time of a query on a
    copy, reading included.  An answer has at most 24 rows.
    """
    root = out_dir or new_output_dir(spark, "format_comparison")
    parquet = enrich_yellow_trips(spark, tables_dir, f"{root}/parquet")
    copies = {"csv": read_csv(spark, write_csv(parquet, f"{root}/csv"), parquet.schema), "parquet": parquet}
    rows = []
    for name, copy in copies.items():
        view = f"enriched_trips_{name}"
        copy.createOrReplaceTempView(view)
        for query, text in COMPARED_QUERIES.items():
            start = time.perf_counter()
            answer = [r.asDict() for r in spark.sql(text.format(trips=view)).collect()]
            seconds = time.perf_counter() - start
            rows += [(name, query, r.get("borough_pickup"), r.get("borough_dropoff"), r.get("hour"),
                      None if r["value"] is None else float(r["value"]), seconds) for r in answer]
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)
