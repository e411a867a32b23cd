"""A monthly summary per service that grows as trip files arrive.

Each trip table is a stream of files whose checkpoint lists the files counted
so far.  A micro-batch reduces its new files to one row per month and adds
them to the summary, which is versioned per micro-batch: a batch repeated
after a stop finds its entry and changes nothing.  Earlier files are never
read again, and a file with rides of an old month corrects that month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from hackney.functions.time import duration_seconds, month_start
from hackney.operators.quality import clean
from hackney.plans.cleaning import TYPED_TRIPS_SQL, to_canonical
from hackney.session import job_state_dir
from hackney.sources.tables import stream_table
from hackney.sources.trips import SERVICES, Service, with_year
from hackney.streaming.state import BatchStore

TOTALS = ("total_distance", "total_fare", "total_minutes")
SUMMARY_SCHEMA = StructType([StructField("service", StringType(), True), StructField("month", DateType(), True),
                             StructField("rides", LongType(), True), *[StructField(t, DoubleType(), True) for t in TOTALS]])


def summarise(trips: DataFrame) -> DataFrame:
    """Rides, miles, fares and minutes of cleaned trips per service and pickup month."""
    minutes: Column = duration_seconds("pickup_datetime", "dropoff_datetime") / 60
    return trips.groupBy("service", month_start("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("total_fare"), F.sum(minutes).alias("total_minutes"))


def add_up(parts: DataFrame) -> DataFrame:
    """One row per service and month from any number of partial summaries."""
    return parts.groupBy("service", "month").agg(*[F.sum(c).alias(c) for c in ("rides", *TOTALS)])


def add_new_files(spark: SparkSession, tables_dir: str, service: Service, table: str, layout: StructType, state_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the files of one table that arrived since the last run; returns the table's summary so far."""
    store = BatchStore(spark, f"{state_dir}/store")

    def count(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        new = summarise(to_canonical(clean(with_year(service, layout, batch), service), service))
        store.commit(batch_id, {"summary": add_up(store.read_latest("summary", SUMMARY_SCHEMA, before=batch_id).unionByName(new))})

    query = (stream_table(spark, tables_dir, table, layout, max_files_per_trigger).writeStream.foreachBatch(count)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read_latest("summary", SUMMARY_SCHEMA)


def refresh_monthly_summary(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Rides, miles, fares and minutes per service and month over all trip files that have arrived.

    With the same ``state_dir``, a later run reads only files that are new.
    """
    state = state_dir or job_state_dir(spark, "monthly_summary")
    parts = [add_new_files(spark, tables_dir, service, table, layout, f"{state}/{table}", max_files_per_trigger)
             for service in SERVICES for table, layout in service.layouts]
    return add_up(reduce(DataFrame.unionByName, parts))


MONTHLY_SUMMARY_SQL = TYPED_TRIPS_SQL + """
SELECT service, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, count(*) AS rides,
       sum(trip_distance) AS total_distance, sum(fare_amount) AS total_fare,
       sum(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0) AS total_minutes
FROM unified GROUP BY 1, 2"""
