"""k-means building blocks over DataFrame columns.

Assignment is a native expression (squared distances to a handful of
broadcast-sized centre literals, smallest first, ties to the lower index),
so a Lloyd step is one partial aggregation per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lower index."""
    cands = []
    for k, c in enumerate(centres):
        d = sum(((F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v))) for f, v in zip(features, c)),
                F.lit(0.0))
        cands.append(F.struct(d.alias("d"), F.lit(k).alias("k")))
    return F.array_min(F.array(*cands))["k"]


def lloyd_step(points: DataFrame, features: Sequence[str],
               centres: list[list[float]]) -> tuple[list[list[float]], list[int]]:
    """One assign-then-average step; a centre without points keeps its place."""
    assigned = points.select(nearest_centre(features, centres).alias("_k"), *features)
    rows = assigned.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.sum(f).alias(f) for f in features]).collect()
    new = [list(c) for c in centres]
    sizes = [0] * len(centres)
    for r in rows:
        sizes[r["_k"]] = r["_n"]
        new[r["_k"]] = [r[f] / r["_n"] for f in features]
    return new, sizes


def polish(points: DataFrame, features: Sequence[str], centres: list[list[float]], max_steps: int = 1000,
           tolerance: float = 1e-9) -> tuple[list[list[float]], list[int]]:
    """Lloyd steps until no coordinate moves by more than ``tolerance`` of its size.

    Sums over partitions can differ in their last digits from pass to pass, so
    exact equality isn't asked for.  Raises an error if the steps don't suffice.
    """
    for _ in range(max_steps):
        new, sizes = lloyd_step(points, features, centres)
        still = all(math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance) for a, b in zip(new, centres) for x, y in zip(a, b))
        centres = new
        if still:
            return centres, sizes
    raise RuntimeError(f"centres still move after {max_steps} steps")
