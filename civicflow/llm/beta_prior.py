"""Beta priors for shares observed in groups that belong to larger groups, such as hosts in a domain.

A group's share leans on what its siblings show, never on its own observations, which would then count twice. A large
sibling is one example of how siblings behave, however many observations it has, so its counts are discounted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of a prior where no group has a sibling to compare it with.
UNKNOWN_WEIGHT = 2.0


def sibling_weight(groups: DataFrame, parents: Sequence[str] = ()) -> float:
    """How many observations the common share of siblings is worth to one of them, from an analysis of variance.

    ``groups`` has one row per group with its observations ``n`` (at least 1) and ``hits``; siblings share the columns
    ``parents``. The more siblings differ beyond chance, the lighter the prior. Few siblings cannot prove that all are
    alike, so the weight never exceeds the number of comparisons by more than two.
    """
    n, hits = F.col("n"), F.col("hits")
    families = groups.groupBy(*parents).agg(
        F.count("*").alias("k"), F.sum("n").alias("all"), F.sum(hits * hits / n).alias("own"),
        (F.sum(hits) * F.sum(hits) / F.sum(n)).alias("common"), F.sum(hits * (n - hits) / n).alias("within"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("room"),
    )
    got = families.agg(
        F.sum(F.col("own") - F.col("common")).alias("between"), F.sum(F.col("k") - 1).alias("compared"),
        F.sum("within").alias("within"), F.sum(F.col("all") - F.col("k")).alias("free"), F.sum("room").alias("room"),
    ).first()
    if not got["compared"] or not got["free"]:
        return UNKNOWN_WEIGHT
    by_chance = got["within"] / got["free"]
    beyond = max(0.0, (got["between"] - got["compared"] * by_chance) / got["room"])
    if by_chance + beyond == 0:
        return UNKNOWN_WEIGHT
    alike = min(max(beyond / (beyond + by_chance), 1e-9), 0.999)
    return min(1 / alike - 1, got["compared"] + 2.0)


def discounted(n: Column, weight: float) -> Column:
    """How many independent observations of the siblings' common share ``n`` observations of one group are worth."""
    return n * F.lit(weight + 1) / (n + F.lit(weight))


def inherited(known: Column, weight: float) -> Column:
    """The weight of a group's prior whose mean is itself known from only ``known`` observations."""
    return known * F.lit(weight) / (known + F.lit(weight + 1))


def surely(rate: Column, n: Column, spread: float = 1.645) -> Column:
    """The lower end of a posterior share from ``n`` observations, the prior's included (1.645: 95 % one-sided)."""
    return rate - spread * F.sqrt(rate * (1 - rate) / (n + 1))
