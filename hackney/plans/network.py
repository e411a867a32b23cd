"""The zones as a network of rides: which zones an endless chain of rides passes most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.plans.demand import trips_of
from hackney.session import shared_dir

#: Probability that the chain goes on with a ride instead of starting anywhere.
GOES_ON = 0.85
_STEPS_PER_CHECK = 10


def visit_shares(flows: DataFrame, goes_on: float = GOES_ON, tolerance: float = 1e-8) -> DataFrame:
    """(zone, score) for every zone of ``flows`` (origin, target, rides).

    From a zone with rides the chain takes one of them with probability
    ``goes_on``, each equally likely, and else goes to any zone; from a zone
    without rides it always goes to any zone.  Scores add up to 1.

    Restarts spread evenly, so the scores are in proportion to the solution of
    ``visits = 1 + arrivals by rides``, which is found by repeating that step until
    no zone changes by more than the relative ``tolerance``.  Works on one row per
    zone pair, however many rides there are.
    """
    shared_dir(flows.sparkSession)
    leaving = flows.groupBy("origin").agg(F.sum("rides").alias("leaving"))
    links = flows.join(leaving, "origin").select("origin", "target", (goes_on * F.col("rides") / F.col("leaving")).alias("part"))
    zones = links.select(F.col("origin").alias("zone")).union(links.select("target")).distinct()
    # With an empty link to itself, a zone without arrivals keeps its row.
    links = links.unionByName(zones.select(F.col("zone").alias("origin"), F.col("zone").alias("target"), F.lit(0.0).alias("part"))).checkpoint()
    visits, change = zones.withColumn("visits", F.lit(1.0)).checkpoint(), 1.0
    while change > tolerance:
        before = visits
        for _ in range(_STEPS_PER_CHECK):
            # One row per zone is broadcast.
            visits = (links.join(F.broadcast(visits), F.col("origin") == F.col("zone")).groupBy("target")
                      .agg((1 + F.sum(F.col("part") * F.col("visits"))).alias("visits")).withColumnRenamed("target", "zone"))
        visits = visits.checkpoint()
        both = visits.join(before.withColumnRenamed("visits", "earlier"), "zone")
        change = both.agg(F.max(F.abs(F.col("visits") / F.col("earlier") - 1))).first()[0] or 0.0
    return visits.select("zone", (F.col("visits") / F.sum("visits").over(Window.partitionBy())).alias("score"))


def rank_zones_by_flow(spark: SparkSession, tables_dir: str, trips: DataFrame | None = None) -> DataFrame:
    """Zones by the share of visits that an endless chain of cleaned rides pays them; place 1 is the main hub."""
    flows = (trips_of(spark, tables_dir, trips).where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
             .groupBy(F.col("pu_location_id").alias("origin"), F.col("do_location_id").alias("target")).agg(F.count("*").alias("rides")))
    order = Window.orderBy(F.desc("score"), "location_id")
    return visit_shares(flows).select(F.col("zone").alias("location_id"), "score").withColumn("place", F.row_number().over(order))
