"""Numbering the rows of a table in a given order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.sources.staging import staged

# monotonically_increasing_id keeps the row's place in its partition in the lower bits.
_PLACE_BITS = 33


def numbered(rows: DataFrame, *order: str | Column, name: str = "number") -> DataFrame:
    """``rows`` with a gapless long ``name`` from 0 that follows ``order``; rows equal in it are numbered in any order.

    Rows are split into ranges of ``order``, and each range is sorted by its own task. A range's numbers start where those
    of the ranges before it end, which takes one count per range. The sorted ranges are written once, so that the counts
    and the numbers come from the same split even if executors are lost.
    """
    split = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    split = staged(split.withColumn("__place", F.monotonically_increasing_id()))
    of_range = F.shiftright("__place", _PLACE_BITS)
    sizes = split.groupBy(of_range.alias("__range")).agg(F.count("*").alias("__rows"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    # One row per range, so never more than the session's shuffle partitions.
    placed = split.join(F.broadcast(starts), of_range == F.col("__range"))
    number = F.col("__start") + F.col("__place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return placed.select(*[F.col(f"`{c}`") for c in rows.columns], number.alias(name))
