"""Shares and per-group rankings over aggregated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(df: DataFrame, group: list[str], value: str, out: str = "share") -> DataFrame:
    """Add ``out`` = value / total of value within ``group``.

    Meant for aggregated tables (one row per key), where each group is
    small; the window then costs one shuffle of the aggregate only.
    """
    w = Window.partitionBy(*group)
    return df.withColumn(out, F.col(value).cast("double") / F.sum(value).over(w))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    The order must be total (break ties on keys) so the result is stable.
    Spark plans ``row_number() <= k`` with a per-task group limit before
    the shuffle, so at most ``k`` rows per group and task move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
