"""Ordered application of changes, as distributed scans rather than loops.

Requests to one target apply one after another in ``seq`` order. Where a
request's outcome depends only on the request and the original row, the order
only matters for "the state after this request", which is a running
"last value so far" per target: a prefix scan.

A window partitioned by target alone would send every request of a hot target
to one task. ``carry_forward`` splits each target's requests into blocks of
``seq``: the scan runs inside each (target, block), the last value of every
block is summarised, and a second scan over those much smaller summaries gives
each block the value carried in from the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def carry_forward(df: DataFrame, key: str, order: str, cols: list[str],
                  block: int | Column = BLOCK) -> DataFrame:
    """For every row, the latest non-NULL value of each of ``cols`` at or before it.

    Values are taken per ``key`` in ``order``; each column is carried on its own.
    ``block`` is how many steps of a numeric order form a block, or a column that
    numbers the blocks and rises with the order.
    The result has the input columns plus ``<col>_so_far`` for each column.
    """
    blk = "_blk"
    staged = df.withColumn(blk, block if isinstance(block, Column) else F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(key, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.select(
        "*", *[F.last(c, ignorenulls=True).over(inside).alias(f"_loc_{c}") for c in cols]
    )
    summary = staged.groupBy(key, blk).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_end_{c}") for c in cols]
    )
    before = Window.partitionBy(key).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, blk, *[F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_in_{c}") for c in cols]
    )
    out = local.join(carried, [key, blk], "left")
    return out.select(
        *df.columns,
        *[F.coalesce(f"_loc_{c}", f"_in_{c}").alias(f"{c}_so_far") for c in cols],
    )


def last_per_key(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """The latest non-NULL value of each of ``cols`` per ``key`` (one row per key).

    A grouped aggregate: partial aggregation runs before the shuffle, so a hot
    key costs one row per map task.
    """
    return df.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    )


def first_per_key(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The smallest ``order`` value per key (one row per key), as ``_first``."""
    return df.groupBy(*keys).agg(F.min(order).alias("_first"))


def state_before(df: DataFrame, key: str, order: str, cols: list[str], count: str, block: int = BLOCK) -> DataFrame:
    """For every row, what the rows of its ``key`` with a smaller ``order`` left behind.

    That is the latest non-NULL value of each of ``cols`` and the sum of
    ``count``, which replace the row's own. Scanned in blocks like
    ``carry_forward``, so a hot key is not one task's work.
    """
    staged = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(key, "_blk").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        *[c for c in df.columns if c not in (*cols, count)], "_blk",
        *[F.last(c, ignorenulls=True).over(inside).alias(f"_loc_{c}") for c in cols],
        F.sum(count).over(inside).alias("_loc_sum"),
    )
    ends = staged.groupBy(key, "_blk").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_end_{c}") for c in cols],
        F.sum(count).alias("_end_sum"),
    )
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        key, "_blk", *[F.last(f"_end_{c}", ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in cols],
        F.sum("_end_sum").over(earlier).alias("_in_sum"),
    )
    return local.join(carried, [key, "_blk"]).select(
        *[c for c in df.columns if c not in (*cols, count)],
        *[F.coalesce(f"_loc_{c}", f"_in_{c}").alias(c) for c in cols],
        (F.coalesce("_loc_sum", F.lit(0)) + F.coalesce("_in_sum", F.lit(0))).alias(count),
    )


def running_count_and_max(df: DataFrame, key: str, order: str, col: str, block: int = BLOCK) -> DataFrame:
    """Add ``place`` (1 for the first row of its ``key``) and ``<col>_max``, the largest ``col`` so far.

    Scanned in blocks like ``carry_forward``, so a hot key is not one task's work.
    """
    staged = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged.groupBy(key, "_blk").agg(F.count("*").alias("_n"), F.max(col).alias("_m")).select(
        key, "_blk", F.sum("_n").over(earlier).alias("_before"), F.max("_m").over(earlier).alias("_max_before"))
    local = staged.select("*", F.count("*").over(inside).alias("_here"), F.max(col).over(inside).alias("_max_here"))
    return local.join(carried, [key, "_blk"]).select(
        *df.columns, (F.col("_here") + F.coalesce("_before", F.lit(0))).alias("place"),
        F.greatest("_max_here", "_max_before").alias(f"{col}_max"))
