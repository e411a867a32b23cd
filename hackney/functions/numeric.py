"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """Floating NaN becomes NULL, so aggregates and rules skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_away(col: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, ties away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def moment_parts(value: Column) -> Column:
    """Aggregate: count, mean and summed squared distance from the mean of the non-NULL values."""
    n = F.count(value)
    return F.struct(n.alias("n"), F.coalesce(F.avg(value), F.lit(0.0)).alias("mean"),
                    F.coalesce(F.var_pop(value) * n, F.lit(0.0)).alias("spread"))


def merge_moments(parts: Column) -> Column:
    """Moments of all values from an array of ``moment_parts``; keeps full precision for equal values."""

    def merge(a: Column, b: Column) -> Column:
        n = a["n"] + b["n"]
        gap, share = b["mean"] - a["mean"], F.coalesce(F.try_divide(b["n"], n), F.lit(0.0))
        return F.struct(n.alias("n"), (a["mean"] + gap * share).alias("mean"),
                        (a["spread"] + b["spread"] + gap * gap * share * a["n"]).alias("spread"))

    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("spread"))
    return F.aggregate(parts, zero, merge)
