"""Mixing sources to target weights without repeating any source too often.

Targets follow capped water-filling: every source gets its weighted share of all words, a source that would
need more than the allowed number of epochs stops there, and its excess goes to the others by weight, until no
source stands above its cap. Documents are then taken in a seeded order: all of them for each whole epoch and
a hashed part of them for the fraction left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.sources.staging import staged
from civicflow.llm.text import word_count

# Documents have a hashed place of 40 bits. Its top 12 bits deal each source into 4096 slices, of which only the one
# holding the cut is ordered document by document.
_PLACE_BITS, _SLICE_BITS = 40, 12


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources take ``weights`` in turn by code point, NULL last. Each round clamps the sources above their cap and
    shares what is left among the others, so it ends after at most as many rounds as there are sources and
    usually after a few; the driver sees two sums a round.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_epochs)
    table = staged(sources.select("source", "source_size", weight.alias("weight"), cap.alias("cap")))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight
    while True:
        # A source clamped at one level stays clamped, since the level only rises.
        capped = F.col("weight") * level > F.col("cap")
        got = table.agg(
            F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        raised = (total - got["fixed"]) / got["open"] if got["open"] else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return table.select("source", "source_size", F.least(F.col("weight") * F.lit(level), F.col("cap")).alias("target"))


def _draws(sized: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """How often each document is taken: whole epochs, and one more before its source's cut."""
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << _PLACE_BITS))
    slice_ = F.shiftright(F.col("place"), _PLACE_BITS - _SLICE_BITS).cast("int")
    placed = sized.withColumn("place", place).withColumn("slice", slice_)
    by_source = targets.select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)).alias("whole"),
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    # Where each slice starts, counted in words of its source.
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    slices = slices.join(by_source, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.col("of_source"), F.col("slice").alias("of_slice"), "start", "words", "source_size", "target", "whole", "rest"
    )
    joined = placed.join(slices, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
    cut = (F.col("start") < F.col("rest")) & (F.col("start") + F.col("words") > F.col("rest"))
    return joined.withColumn("cut", cut)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """Per document: doc_id, size in words, its source's size and target, and ``copies`` and ``taken`` words.

    All sources together come to as many words as the corpus has, as far as the caps allow. The same documents and
    seed give the same mix. A source without words is taken once. Rows repeating a doc_id share
    its place in the order. Documents without a source form a source of their own.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sources, weights, max_epochs))
    drawn = _draws(sized, targets, seed)
    # Only a cut slice needs its documents in order; a document is taken if its middle lies before the cut.
    ahead = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(ahead), F.lit(0)) + F.col("size") / 2
    inside = drawn.filter("cut").withColumn("extra", middle <= F.col("rest"))
    outside = drawn.filter("not cut").withColumn("extra", F.col("start") + F.col("words") <= F.col("rest"))
    copies = F.least(F.col("whole").cast("int") + (F.col("extra") & (F.col("rest") > 0)).cast("int"), F.lit(int(max_epochs)))
    return inside.unionByName(outside).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )
