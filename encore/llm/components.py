"""Connected components of a link table, by alternating star contraction.

Each round links the neighbours of every node to the smallest node among
them, first the larger neighbours, then the smaller ones, until every
component is a star around its smallest node.  Minima are combined before
they are shuffled, joins on a busy node can be split, and only a row count and
a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(low, "a").where("b <> m").select(F.col("b").alias("a"),
                                                       F.col("m").alias("b"))
    return moved.union(low).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that a link joins to another.

    ``links`` holds pairs of ``bigint`` nodes in any order, repeats and loops
    included; NULL nodes link nothing.  ``component`` is the smallest node
    that can be reached.
    """
    edges = materialize(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a <> b").distinct())
    seen = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
