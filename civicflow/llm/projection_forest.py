"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the space again and again by random planes. The trees are grown on a bounded sample, then every vector is
dropped down all of them. A query walks the whole forest through one priority queue, always into the branch whose planes
it lies least beyond, until the leaves it reached hold enough vectors. Those are compared exactly, leaf by leaf.

How many are enough depends on the data: clustered vectors need few, evenly spread ones many. The index finds out by
searching its own sample for neighbours that it knows, and visits the share of the forest that the wanted recall takes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.sources.staging import staged

TREES = 4
# The planes are chosen from at most so many vectors; all vectors are indexed.
SAMPLE_ROWS = 20_000
# Vectors in a leaf, as far as the sample can tell leaves apart.
LEAF_ROWS = 400
# Sampled vectors whose true neighbours tell how far to search.
TRIALS = 100
# Larger leaves are shared out over several tasks.
ROWS_AT_ONCE = 20_000


@dataclass
class Tree:
    """Inner nodes with a plane each; a child below 0 is the leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    n_leaves: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.full(len(vectors), 0 if len(self.normals) else -1)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.normals[at]) > self.offsets[at]
            node[inner] = self.children[at, side.astype(int)]
        return -1 - node


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int) -> Tree:
    """Split the sample at the median along the line between two of its vectors, down to ``leaf_rows``."""
    random = np.random.default_rng(seed)
    normals, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), -1, 0)]
    while todo:
        rows, parent, side = todo.pop()
        split = None
        for _ in range(8 if len(rows) > leaf_rows else 0):
            one, two = sample[random.choice(rows, 2, replace=False)]
            normal = (two - one) / max(float(np.linalg.norm(two - one)), 1e-12)
            along = sample[rows] @ normal
            beyond = along > np.median(along)
            if beyond.any():  # copies of one vector can't be split
                split = normal, float(np.median(along)), beyond
                break
        if split is None:
            leaves += 1
            number = -leaves
        else:
            number = len(normals)
            normals.append(split[0])
            offsets.append(split[1])
            children.append([0, 0])
            todo += [(rows[~split[2]], number, 0), (rows[split[2]], number, 1)]
        if parent >= 0:
            children[parent][side] = number
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children).reshape(-1, 2), leaves)


def search_leaves(query: np.ndarray, forest: list[Tree], sizes: list[np.ndarray], enough: float) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs that a query visits, nearest first by the one queue of all trees.

    ``enough`` counts vectors over all trees, in which one vector can stand several times.
    """
    queue = [(0.0, t, 0 if len(tree.normals) else -1) for t, tree in enumerate(forest)]
    found, total = [], 0
    while queue and total < enough:
        beyond, t, node = heapq.heappop(queue)
        while node >= 0:
            tree = forest[t]
            margin = float(tree.normals[node] @ query - tree.offsets[node])
            side = int(margin > 0)
            heapq.heappush(queue, (beyond + margin * margin, t, int(tree.children[node, 1 - side])))
            node = int(tree.children[node, side])
        found.append((t, -1 - node))
        total += int(sizes[t][-1 - node])
    return found


def share_to_search(forest: list[Tree], sample: np.ndarray, k: int, recall: float) -> float:
    """The share of the forest's entries to visit so that ``recall`` of the true neighbours is met."""
    placed = [t.leaves(sample) for t in forest]
    sizes = [np.bincount(leaf, minlength=t.n_leaves) for leaf, t in zip(placed, forest)]
    needed = []
    for at in range(0, len(sample), max(1, len(sample) // TRIALS)):
        away = np.square(sample - sample[at]).sum(axis=1)
        away[at] = np.inf
        reached, seen = [np.full(t.n_leaves, np.inf) for t in forest], 0
        for t, leaf in search_leaves(sample[at], forest, sizes, len(forest) * len(sample)):
            seen += sizes[t][leaf]
            reached[t][leaf] = seen
        true = np.argsort(away)[: min(k, len(sample) - 1)]
        needed += np.min([r[leaf[true]] for r, leaf in zip(reached, placed)], axis=0).tolist()
    return float(np.quantile(needed, recall)) / (len(forest) * len(sample)) if needed else 1.0


def _nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The k nearest ids and exact distances for each query, ties to the smaller id."""
    squares = (vectors * vectors).sum(axis=1)
    out = []
    for start in range(0, len(queries), 64):
        some = queries[start : start + 64]
        rough = squares - 2 * (some @ vectors.T)  # orders as the distance does, but for rounding
        for query, row in zip(some, rough):
            last = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
            near = np.flatnonzero(row <= last + 1e-9 * (squares.max() + float(query @ query)))
            exact = np.sqrt(np.square(vectors[near] - query).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            out.append((ids[near][best], exact[best]))
    return out


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 10, recall: float = 0.95) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``: query_id, rank from 1, vec_id and score (distance).

    All other vectors are candidates, and about ``recall`` of the true neighbours are found. Distances are Euclidean, in
    double precision. Vectors that are NULL, all zero, of another length than the rest, or that hold a NULL, infinite or
    undefined part take no part; nor do rows without a vec_id. Equal vectors are queried once. Rows that repeat a vec_id
    count once, with the nearest of their vectors. Other columns are not read.
    """
    parts = F.col("embedding").cast("array<double>")
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select("vec_id", parts.alias("v")).filter("vec_id is not null and v is not null").filter(~bad & F.exists("v", lambda x: x != 0))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("v").toPandas()["v"].tolist()
    kind = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], kind)
    lengths = [len(v) for v in sample]
    length = max(set(lengths), key=lengths.count)
    rows = usable.filter(F.size("v") == length)
    grown = np.array([v for v in sample if len(v) == length])
    total = rows.count()
    forest = [grow_tree(grown, max(4, LEAF_ROWS * len(grown) // total), seed) for seed in range(TREES)]
    enough = max(share_to_search(forest, grown, k, recall) * TREES * total, TREES * (k + 1))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                matrix = np.stack(frame["v"].to_numpy())
                yield pd.DataFrame({"vec_id": frame["vec_id"], "v": frame["v"], "leaves": np.stack([t.leaves(matrix) for t in forest], 1).tolist()})

    placed = staged(rows.mapInPandas(place, "vec_id long, v array<double>, leaves array<int>"))
    in_leaves = placed.select("vec_id", "v", F.posexplode("leaves").alias("tree", "leaf"))
    # One count per leaf of a forest of bounded size.
    sizes = [np.zeros(t.n_leaves, np.int64) for t in forest]
    for r in in_leaves.groupBy("tree", "leaf").count().collect():
        sizes[r["tree"]][r["leaf"]] = r["count"]
    shares = [-(-s // ROWS_AT_ONCE) for s in sizes]

    asking = placed.filter(F.col("vec_id") % every == 0).select("vec_id", "v")
    queries = staged(asking.groupBy("v").agg(F.min("vec_id").alias("query")))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for query, v in zip(frame["query"], frame["v"]):
                stops = [(t, leaf, part) for t, leaf in search_leaves(v, forest, sizes, enough) for part in range(shares[t][leaf])]
                yield pd.DataFrame(stops, columns=["tree", "leaf", "part"]).assign(query=query, v=[v] * len(stops))

    visits = queries.mapInPandas(visit, "tree int, leaf int, part int, query long, v array<double>")
    parts = [(t, leaf, int(n)) for t, s in enumerate(shares) for leaf, n in enumerate(s) if n]
    by_leaf = in_leaves.join(vectors.sparkSession.createDataFrame(parts, "tree int, leaf int, parts int"), ["tree", "leaf"])
    dealt = by_leaf.select("vec_id", "v", "tree", "leaf", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        # Repeated rows lie in the same leaf and part, where they would take up places among the nearest.
        held = held[~pd.DataFrame({"id": held["vec_id"], "v": [v.tobytes() for v in held["v"]]}).duplicated().to_numpy()]
        found = _nearest(np.stack(asked["v"].to_numpy()), np.stack(held["v"].to_numpy()), held["vec_id"].to_numpy(), k + 1)
        return pd.DataFrame({
            "query": np.repeat(asked["query"].to_numpy(), [len(i) for i, _ in found]),
            "vec_id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found]),
        })

    keys = ["tree", "leaf", "part"]
    near = visits.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(compare, "query long, vec_id long, score double")
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    best = near.groupBy("query", "vec_id").agg(F.min("score").alias("score")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    # One more than asked for was kept, since a query's own vector is among them.
    own = asking.select(F.col("vec_id").alias("query_id"), "v").distinct().join(queries, "v").select("query_id", "query")
    ranked = own.join(best, "query").filter(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
