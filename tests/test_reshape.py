"""Reshaping and partition-pruned reads."""

from pyspark.sql.types import IntegerType, StructField, StructType, StringType

from hackney.operators.reshape import melt, pivot_mean
from hackney.sources.files import read_year, write_partitioned


def test_pivot_mean_averages_duplicates_and_melts_back(spark):
    df = spark.createDataFrame([(0, "a", 1.0), (0, "a", 2.0), (0, "b", 4.0), (1, "a", 1.23456)],
                               "i int, k string, v double")
    wide = pivot_mean(df, ["i"], "k", "v").orderBy("i").collect()
    assert [tuple(r) for r in wide] == [(0, 1.5, 4.0), (1, 1.235, None)]
    long = melt(pivot_mean(df, ["i"], "k", "v"), ["i"], "k", "v").where("v IS NOT NULL").collect()
    assert sorted(tuple(r) for r in long) == [(0, "a", 1.5), (0, "b", 4.0), (1, "a", 1.235)]


def test_read_year_prunes_partitions(spark, tmp_path):
    schema = StructType([StructField("name", StringType()), StructField("year", IntegerType())])
    df = spark.createDataFrame([("x", 2020), ("y", 2021), ("z", 2021)], schema)
    path = str(tmp_path / "t")
    write_partitioned(df, path, ("year",))
    got = read_year(spark, path, 2021, schema)
    assert sorted(r.name for r in got.collect()) == ["y", "z"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
