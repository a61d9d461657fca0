"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.sources.staging import staged


def components(links: DataFrame) -> DataFrame:
    """One row per node of ``links`` (a, b): ``node`` and ``component``, the smallest node reachable.

    Each round moves every node to its smallest neighbour and carries the links along, which keeps what is
    connected together and shrinks the graph until no link is left. All of it stays in tables.
    """
    links = staged(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = staged(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")))
    while not links.isEmpty():
        # Only the larger end of a link moves.
        moves = staged(links.groupBy(F.col("b").alias("from")).agg(F.min("a").alias("to")))

        def moved(table: DataFrame, column: str) -> DataFrame:
            joined = table.join(moves, F.col(column) == F.col("from"), "left")
            return joined.withColumn(column, F.coalesce("to", column)).drop("from", "to")

        labels = staged(moved(labels, "component"))
        both = moved(moved(links, "a"), "b").filter("a != b")
        links = staged(both.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels
