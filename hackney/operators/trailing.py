"""Trailing row windows (each row plus its N-1 predecessors) without hot keys.

A window partitioned only by the key would put a key holding a third of all
rows into one task.  Instead rows are numbered within their key in three
bounded steps: counted per (key, hour) (a small table), offset by the
running count of earlier hours, and ranked within their own hour.  The row
number cuts each key into segments of ``segment_rows`` rows; the last
``N - 1`` rows of every segment are copied into the next one, so each
segment holds everything its rows' windows need and the window runs per
(key, segment).

A general aggregate is computed anew over each row's whole window.  Means and
deviations are not: the rows are also cut into blocks of ``N``, so a window is the
end of one block and the beginning of the next.  Running figures from both sides of
each block are put together, which costs the same for any ``N`` and loses no
digits, as differences of running sums would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from hackney.functions.time import hour_start


def number_within_key(df: DataFrame, key: str, ts: str, tie_breakers: list[str]) -> DataFrame:
    """Add ``_idx``: 0-based position of each row within its key, ordered by ts then ties."""
    tagged = df.withColumn("_hour", hour_start(ts))
    counts = tagged.groupBy(key, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col(key).alias("_key"), F.col("_hour").alias("_from"), "_before")
    within = Window.partitionBy(key, "_hour").orderBy(ts, *tie_breakers)
    ranked = tagged.join(counts, F.col(key).eqNullSafe(F.col("_key")) & F.col("_hour").eqNullSafe(F.col("_from")), "left")
    return ranked.withColumn("_idx", F.col("_before") + F.row_number().over(within) - 1).drop(
        "_hour", "_before", "_key", "_from")


def _running_moments(columns: Sequence[str], frame: WindowSpec) -> Column:
    """Count, mean and sum of squared deviations of each column over ``frame``."""
    return F.struct(*[F.struct(F.count(c).over(frame).alias("n"), F.coalesce(F.avg(c).over(frame), F.lit(0.0)).alias("mean"),
                               F.coalesce(F.var_pop(c).over(frame) * F.count(c).over(frame), F.lit(0.0)).alias("squares")).alias(c)
                      for c in columns])


def _mean_and_deviation(column: str) -> list[str]:
    """SQL of ``mean_`` and ``std_`` of a column from its figures in ``_old`` and ``_new``."""
    old, new = f"_old.`{column}`", f"_new.`{column}`"
    # The first rows of a key have no older block.
    n_old = f"coalesce({old}.n, 0)"
    n = f"({n_old} + {new}.n)"
    mean = f"({old}.mean * {n_old} + {new}.mean * {new}.n) / {n}"
    squares = f"({old}.squares + {new}.squares + power({old}.mean - {new}.mean, 2) * {n_old} * {new}.n / {n})"
    return [f"CASE WHEN {n} = 0 THEN NULL WHEN {n_old} = 0 THEN {new}.mean WHEN {new}.n = 0 THEN {old}.mean ELSE {mean} END AS `mean_{column}`",
            f"CASE WHEN {n} < 2 THEN NULL ELSE sqrt(CASE WHEN {n_old} = 0 THEN {new}.squares WHEN {new}.n = 0 THEN {old}.squares"
            f" ELSE {squares} END / ({n} - 1)) END AS `std_{column}`"]


def trailing_window(df: DataFrame, key: str, ts: str, tie_breakers: list[str], rows: int,
                    aggregates: dict[str, Column], segment_rows: int = 100_000, moments: Sequence[str] = ()) -> DataFrame:
    """Add figures over each row and its ``rows - 1`` predecessors in its key.

    ``aggregates`` maps output names to aggregate columns (for example
    ``F.max("x")``); they are evaluated over the trailing frame.  For each column in
    ``moments``, ``mean_<column>`` and ``std_<column>`` (sample deviation, NULL below
    two values) are added at a cost that doesn't depend on ``rows``, and with them
    ``window_rows``, the number of rows in the window.
    """
    if segment_rows < rows:
        raise ValueError("segment_rows must be at least the window length")
    numbered = number_within_key(df, key, ts, tie_breakers)
    seg = F.floor(F.col("_idx") / segment_rows)
    own = F.struct(seg.alias("_seg"), F.lit(True).alias("_own"))
    halo = F.struct((seg + 1).alias("_seg"), F.lit(False).alias("_own"))
    copied = F.col("_idx") % segment_rows >= segment_rows - rows
    out = numbered.select("*", F.inline(F.when(copied, F.array(own, halo)).otherwise(F.array(own))))
    segment = Window.partitionBy(key, "_seg").orderBy("_idx")
    if aggregates:
        frame = segment.rowsBetween(-(rows - 1), 0)
        out = out.select("*", *[agg.over(frame).alias(name) for name, agg in aggregates.items()])
    if moments:
        block = Window.partitionBy(key, "_seg", F.floor(F.col("_idx") / rows))
        later = block.orderBy(F.desc("_idx")).rowsBetween(Window.unboundedPreceding, -1)
        so_far = block.orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
        out = (out.withColumn("_later", _running_moments(moments, later)).withColumn("_new", _running_moments(moments, so_far))
               .withColumn("_old", F.lag("_later", rows).over(segment)).where("_own")
               .selectExpr("*", f"least(_idx + 1, {rows}L) AS window_rows", *[c for m in moments for c in _mean_and_deviation(m)])
               .drop("_later", "_new", "_old"))
    return out.where(F.col("_own")).drop("_seg", "_own", "_idx")
