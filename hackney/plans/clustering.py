"""Batch clustering of cleaned yellow trips by distance, fare and passengers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from hackney.operators.kmeans import polish
from hackney.plans.cleaning import cleaned
from hackney.sources.trips import YELLOW

FEATURES = ("trip_distance", "fare_amount", "passenger_count")
SEEDS = (42, 7, 2024)

CLUSTER_SCHEMA = StructType([StructField("cluster_id", IntegerType(), False),
                             StructField("size", LongType(), False),
                             StructField("center_distance", DoubleType(), True),
                             StructField("center_fare", DoubleType(), True),
                             StructField("center_passengers", DoubleType(), True)])


def kmeans_trip_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Eight clusters of cleaned yellow trips, unscaled.

    Spark ML's k-means (k-means|| start, distributed Lloyd steps) runs from
    several seeds and the lowest-cost model is kept; a final series of exact
    Lloyd steps makes the result a fixed point of assign-then-average.
    """
    points = (cleaned(spark, tables_dir, YELLOW).select(*FEATURES)
              .where(F.col("trip_distance").isNotNull() & F.col("fare_amount").isNotNull()
                     & F.col("passenger_count").isNotNull())
              .persist(StorageLevel.MEMORY_AND_DISK))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    best = None
    for seed in SEEDS:
        model = KMeans(k=k, seed=seed, tol=1e-4, maxIter=100, initMode="k-means||").fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    centres, sizes = polish(points, FEATURES, best[1])
    points.unpersist()
    rows = [(i, sizes[i], *centres[i]) for i in range(len(centres))]
    return spark.createDataFrame(rows, CLUSTER_SCHEMA)
