"""Snapshot exports read back as a table, and SQL views over a tables folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.numeric import nan_to_null
from hackney.sources.dimensions import read_weather
from hackney.sources.tables import read_table
from hackney.sources.trips import SERVICES

TABLES = ("yellow_trips", "yellow_trips_legacy", "green_trips", "fhv_trips", "hvfhv_trips",
          "taxi_zones", "zone_shapes", "amenities", "weather_hourly", "ride_messages")


def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-statistics lines ``mean,<TAB>std`` below ``root``, numbered from 0 per key and metric.

    Key, metric and time of writing come from the folders of each file
    (``key=``, ``metric=``, ``written=``).
    """
    df = spark.read.schema("value string, key string, metric string, written string").text(root)
    parts = F.split("value", ",")
    order = Window.partitionBy("key", "metric").orderBy("written")
    return df.select("key", "metric", "written", (F.row_number().over(order) - 1).alias("line_no"),
                     nan_to_null(F.trim(parts[0], F.lit(" \t")).try_cast("double")).alias("mean"),
                     nan_to_null(F.trim(parts[1], F.lit(" \t")).try_cast("double")).alias("std"))


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose every input table as a temporary view, for ad-hoc ``spark.sql`` queries.

    Trips delivered as CSV and downloaded weather files give views with the
    columns that the library reads.
    """
    layouts = {table: layout for service in SERVICES for table, layout in service.layouts}
    names = []
    for name in TABLES:
        readers = [lambda: read_table(spark, tables_dir, name)]
        if name in layouts:
            readers.append(lambda: read_table(spark, tables_dir, name, layouts[name]))
        if name == "weather_hourly":
            readers.append(lambda: read_weather(spark, tables_dir))
        for read in readers:
            try:
                read().createOrReplaceTempView(name)
                names.append(name)
                break
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
    return names
