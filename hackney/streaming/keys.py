"""Keys of the trip streams: boroughs and the watch list of pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickup zones watched individually by the live statistics.
WATCH_LIST = (132, 138, 230, 161, 237, 79, 186, 249, 90, 48)

# Borough given to zone ids missing from the zone lookup.
UNKNOWN_BOROUGH = "Unknown"


def with_borough(df: DataFrame, zones: DataFrame, zone_col: str = "pu_location_id",
                 out: str = "borough") -> DataFrame:
    """Add the borough of ``zone_col``; ids not in the lookup get ``Unknown``.

    The lookup's text is kept as it is, including the literal ``N/A``.  It
    has one row per zone, so it is broadcast to the stream.
    """
    lookup = F.broadcast(zones.select(F.col("LocationID").alias("_zone_id"),
                                      F.col("Borough").alias("_borough")))
    joined = df.join(lookup, df[zone_col] == lookup["_zone_id"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_borough"), F.lit(UNKNOWN_BOROUGH))).drop(
        "_zone_id", "_borough")


def on_watch_list(zone_col: str = "pu_location_id", watch: tuple[int, ...] = WATCH_LIST):
    return F.col(zone_col).isin(*watch)
