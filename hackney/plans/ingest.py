"""Ingest jobs: read each service's raw files with declared schemas, keep
the analysed columns, add the pickup year and write Parquet partitioned by
year.

Nothing is filtered or deduplicated here; stray years (pickups in 2001 or
2088 inside recent files) get partitions of their own, so later jobs can
count and exclude them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from hackney.session import new_output_dir, run_stamp
from hackney.sources.files import read_back, write_partitioned
from hackney.sources.trips import (FHV, GREEN, HVFHV, HVFHV_TYPED, YELLOW, Service,
                                   read_service)


def with_year_schema(typed: StructType) -> StructType:
    return StructType(typed.fields + [StructField("year", IntegerType(), True)])


def partition_by_year(spark: SparkSession, tables_dir: str, service: Service,
                      keep: StructType, out_dir: str | None = None) -> DataFrame:
    """Typed rows of ``service`` written partitioned by pickup year, read back.

    Each run writes a version of its own below ``out_dir`` and returns that
    version alone, so a rerun neither fails nor repeats rows, and readers of an
    earlier version aren't disturbed.
    """
    out_schema = with_year_schema(keep)
    df = read_service(spark, tables_dir, service).select(*out_schema.fieldNames())
    path = f"{out_dir}/{run_stamp()}" if out_dir else new_output_dir(spark, f"{service.name}_by_year")
    write_partitioned(df, path, ("year",))
    return read_back(spark, path, out_schema)


def partition_yellow_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both yellow layouts into one typed schema, partitioned by pickup year."""
    return partition_by_year(spark, tables_dir, YELLOW, YELLOW.typed, out_dir)


def partition_green_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Green taxi files, typed and partitioned by pickup year."""
    return partition_by_year(spark, tables_dir, GREEN, GREEN.typed, out_dir)


def partition_fhv_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For-hire vehicle files with SR_Flag as a nullable long, partitioned by year.

    Text columns such as base numbers are kept byte for byte.
    """
    return partition_by_year(spark, tables_dir, FHV, FHV.typed, out_dir)


def partition_hvfhv_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """High-volume rides without trip_time, partitioned by pickup year.

    This is the largest table and one pickup zone holds a tenth of it; the
    write rebalances by size, so no task or file depends on that zone.
    """
    return partition_by_year(spark, tables_dir, HVFHV, HVFHV_TYPED, out_dir)
