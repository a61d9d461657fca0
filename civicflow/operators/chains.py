"""Resolving chains of duplicate requests to their root request.

A duplicate request names a parent, which may itself be a duplicate. The
chains are resolved by pointer doubling: every node keeps a pointer to an
ancestor and the number of steps to it, and each round replaces the pointer
by the pointer's own pointer, so after ``k`` rounds a node has moved up to
``2**k`` steps. A chain of length ``L`` resolves in ``ceil(log2(L)) + 1``
rounds, each one self-join of the edge table. A node still moving after
``ceil(log2(n)) + 1`` rounds (``n`` edges) must be on a cycle or lead into
one, since any acyclic chain has at most ``n`` steps.

Each round's state is checkpointed to the session's checkpoint folder, so
the plan stays short and a lost executor recomputes one round, not all of
them. A parent shared by many children is a skewed join key; adaptive
execution splits such partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.sources.staging import staged


def parent_edges(requests: DataFrame, node: str = "sr_number", parent: str = "parent_sr_number") -> DataFrame:
    """One (node, parent) edge per node that names a non-blank parent; the smallest parent wins."""
    p = F.trim(F.col(parent))
    return (
        requests.select(F.col(node).alias("node"), p.alias("parent"))
        .where(F.col("parent").isNotNull() & (F.col("parent") != ""))
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow each node's parents to a node without an edge.

    ``edges`` has one row per node: (node, parent). Returns (node, root,
    depth) for every node; nodes on or leading into a cycle get NULL root and
    depth. Pointers double in reach each round. While a chain is unfinished,
    fewer nodes move each time, so once their number stays the same only those
    caught in cycles are left: the rounds follow the longest chain.
    """
    state = staged(edges.select("node", F.col("parent").alias("anc"), F.lit(1).cast("bigint").alias("depth")))
    moving = None
    while True:
        s, t = state.alias("s"), state.alias("t")
        step = s.join(t, F.col("s.anc") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"),
            F.coalesce(F.col("t.anc"), F.col("s.anc")).alias("anc"),
            (F.col("s.depth") + F.coalesce(F.col("t.depth"), F.lit(0))).alias("depth"),
            F.col("t.node").isNotNull().alias("moved"),
        )
        # Written and read back, so that the next join is planned by the real size.
        step = staged(step)
        before, moving = moving, step.where("moved").count()
        state = step.drop("moved")
        if moving in (0, before):
            break
    # A node whose pointer still has an edge after the last round never reaches a root.
    s, t = state.alias("s"), state.select(F.col("node").alias("linked")).alias("t")
    return s.join(t, F.col("s.anc") == F.col("t.linked"), "left").select(
        F.col("s.node").alias("node"),
        F.when(F.col("t.linked").isNull(), F.col("s.anc")).alias("root"),
        F.when(F.col("t.linked").isNull(), F.col("s.depth")).alias("depth"),
    )


def duplicate_chains(requests: DataFrame) -> DataFrame:
    """(sr_number, root_sr_number, depth, root_in_table) for every request naming a parent.

    ``root_in_table`` says whether the root is itself a request number of the
    table; it is false for chains that never reach a root.
    """
    resolved = resolve_roots(parent_edges(requests))
    roots = resolved.where(F.col("root").isNotNull()).select("root").distinct()
    present = roots.join(
        requests.select(F.col("sr_number").alias("root")), "root", "left_semi"
    ).withColumn("root_in_table", F.lit(True))
    return resolved.join(present, "root", "left").select(
        F.col("node").alias("sr_number"),
        F.col("root").alias("root_sr_number"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("root_in_table"), F.lit(False)).alias("root_in_table"),
    )
