"""Exact prefix computations without funnelling a key through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                      block_size: int = 100_000) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows (by ``order``) of the same keys.

    ``order`` is a long that increases along the sequence (such as a log
    offset).  Rows are cut into blocks of ``block_size`` consecutive order
    values: block maxima are combined with a small window over blocks, and
    each block's own prefix is a window within the block, so no task ever
    holds more than one block of one key.  NULL when there is no earlier row.
    """
    blk = F.floor(F.col(order) / block_size)
    tagged = df.withColumn("_blk", blk)
    blocks = tagged.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    over_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*keys, "_blk", F.max("_bmax").over(over_blocks).alias("_prior"))
    within = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = tagged.join(blocks, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.greatest(F.col("_prior"), F.max(value).over(within))).drop(
        "_blk", "_prior")


def carry_forward(df: DataFrame, order: str, block: str, columns: list[str]) -> DataFrame:
    """Fill NULLs in ``columns`` with the latest earlier value by ``order``.

    ``block`` names consecutive stretches of the order, such as months.  Each
    stretch is filled by itself; the last known values of earlier stretches
    come from a window with one row per stretch.  NULL remains where nothing
    came before.
    """
    known = df.groupBy(block).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns])
    over_blocks = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = known.select(block, *[F.last(c, ignorenulls=True).over(over_blocks).alias(f"_before_{c}") for c in columns])
    within = Window.partitionBy(block).orderBy(order)
    return df.join(before, block).select(
        *[F.coalesce(F.last(c, ignorenulls=True).over(within), f"_before_{c}").alias(c) if c in columns else c for c in df.columns])
