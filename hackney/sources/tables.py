"""Locating and reading the input tables.

Each table is a Parquet path below a tables folder: ``<tables_dir>/<name>.parquet``,
which may be one file or a folder of monthly files.  Tables with a declared schema
may be headed CSV instead: ``<tables_dir>/<name>.csv``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hackney.sources.files import read_delivered_csv


def table_path(tables_dir: str, name: str, suffix: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{suffix}"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one input table, with a declared schema when one is given.

    With a schema, CSV files take the place of a missing Parquet table.
    """
    if schema is None:
        return spark.read.parquet(table_path(tables_dir, name))
    try:
        return spark.read.schema(schema).parquet(table_path(tables_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return read_delivered_csv(spark, table_path(tables_dir, name, "csv"), schema)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table as a stream of its files, the earliest first.

    The path is given as a pattern, which Spark accepts for a table of one file
    as well as for a folder that new files arrive in, on any file system.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, f"[{name[0]}]{name[1:]}"))
