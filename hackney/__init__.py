"""hackney: Spark-native analytics for taxi and for-hire trip records.

The package turns raw monthly trip files of four services (yellow taxi, green
taxi, for-hire vehicles and high-volume app rides) into typed, cleaned and
enriched tables, and computes demand, route, quality and market-share
analytics over them, plus rolling statistics and online clustering over live
trip messages.  Every job is a Spark DataFrame plan: scans prune columns and
push filters into Parquet, dimensions are broadcast behind size checks, and
aggregations combine partially before they shuffle.

Layout:

- ``sources``   typed readers for trips, dimensions, messages; file sinks
- ``functions`` column expressions: time, rounding, geometry
- ``operators`` reusable DataFrame -> DataFrame building blocks
- ``plans``     the batch jobs, each ``job(spark, tables_dir) -> DataFrame``
- ``streaming`` Structured Streaming jobs over trip message logs
"""

__version__ = "0.1.0"
