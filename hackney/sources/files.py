"""File sinks and read-backs: partitioned Parquet, CSV, named tables.

Writers never replace or delete an existing folder: each run writes a new
folder (see ``hackney.session.new_output_dir``) and the job returns what it
wrote, read back from storage.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType, TimestampNTZType

# Upper bound on rows per written file, so one hot partition value (a busy
# year) is spread over several files instead of one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...],
                      fmt: str = "parquet", max_records_per_file: int = MAX_RECORDS_PER_FILE) -> str:
    """Write ``df`` partitioned by columns, each partition spread by size.

    ``REBALANCE`` on the partition columns lets adaptive execution split
    large partition values into advisory-sized tasks and merge small ones,
    so file sizes do not depend on how skewed the values are.
    """
    (df.hint("rebalance", *partition_by).write.format(fmt)
       .option("maxRecordsPerFile", max_records_per_file)
       .partitionBy(*partition_by).save(path))
    return path


def read_if_written(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The rows at ``path``, or none when nothing was written there yet."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written folder with its declared schema, columns in schema order."""
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*schema.fieldNames())


def csv_text_times(df: DataFrame) -> DataFrame:
    """Timestamps without zone as ``yyyy-MM-dd HH:mm:ss``, with ``.SSSSSS`` only when nonzero."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampNTZType):
            c = F.when(F.date_format(c, "SSSSSS") == "000000", F.date_format(c, "yyyy-MM-dd HH:mm:ss")) \
                 .otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_year(spark: SparkSession, path: str, year: int, schema: StructType,
              column: str = "year") -> DataFrame:
    """One year of a table written partitioned by year; only that folder is listed and read."""
    return read_back(spark, path, schema).where(F.col(column) == year)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              compression: str | None = None) -> str:
    """Headed CSV: timestamps as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``, NULL as an empty field.

    Leading and trailing spaces of text are kept.  ``single_file`` is for
    small dimension tables only; it funnels the rows through one task.
    """
    out = csv_text_times(df.coalesce(1) if single_file else df)
    writer = (out.write.option("header", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with a declared schema.

    An empty field is NULL and a quoted empty one is empty text.  Spark tells
    them apart only if NULL is read as some text of its own.
    """
    return (spark.read.option("header", "true").option("nullValue", "\0").option("emptyValue", "")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .schema(schema).csv(path))


def read_delivered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` from headed CSV files of any origin, in the file or folder ``path``.

    Columns are found by their exact header name in each file, in whatever order
    the files have them; a column that a file lacks is NULL there.  Text fields
    may be quoted, with quotes inside them doubled, and may hold commas and line
    breaks.  An empty field is NULL.  Whole numbers may be written ``1`` or
    ``1.0``; a value that doesn't fit its column's type is NULL.  Only the first
    line of each file is read ahead.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        first = spark.read.text(file).first()
        return tuple(next(csv.reader([first["value"].removeprefix("\ufeff")]))) if first else ()

    layouts = defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(header, files)):
            layouts[names].append(file)
    out = spark.createDataFrame([], schema)
    for names, same in layouts.items():
        if not names:
            continue
        text = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        rows = (spark.read.schema(text).option("header", "true").option("multiLine", "true").option("escape", '"')
                .option("nullValue", "\0").option("emptyValue", "").csv(same))
        cols = []
        for f in schema.fields:
            c = F.col(f"c{names.index(f.name)}") if f.name in names else F.lit(None).cast("string")
            if isinstance(f.dataType, IntegralType):
                c = c.try_cast("decimal(38,6)")
            cols.append(c.try_cast(f.dataType).alias(f.name))
        out = out.unionByName(rows.select(*cols))
    return out
