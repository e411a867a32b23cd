"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_mean(df: DataFrame, index: list[str], column: str, value: str,
               values: list | None = None, places: int | None = 3) -> DataFrame:
    """One row per ``index``, one column per value of ``column``, holding the mean of ``value``.

    Duplicate (index, column) pairs are averaged.  Pass ``values`` when the
    column values are known, which spares Spark a pass to find them.
    """
    wide = df.groupBy(*index).pivot(column, values).agg(F.avg(value))
    if places is None:
        return wide
    return wide.select(*index, *[F.round(F.col(f"`{c}`"), places).alias(c)
                                 for c in wide.columns if c not in index])


def melt(df: DataFrame, index: list[str], name: str = "variable", value: str = "value") -> DataFrame:
    """Wide to long: one row per index and non-index column."""
    cols = [c for c in df.columns if c not in index]
    return df.unpivot(index, cols, name, value)
