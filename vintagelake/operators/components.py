"""Connected components of a graph given as an edge table.

Edges are rewritten in alternating passes: first every node hands its larger
neighbours to the smallest node it knows, then its smaller ones. Paths shorten
geometrically, so the number of passes grows with the logarithm of the longest
chain, and every pass is a partial aggregate and a join. When nothing changes,
each node is linked to the smallest node of its component.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import run_folder


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """``edges`` written to the shared work folder, and a fingerprint of its rows."""
    seen = Observation(f"edges_{uuid.uuid4().hex[:8]}")
    path = run_folder(edges.sparkSession, "edges")
    (edges.observe(seen, F.count(F.lit(1)).alias("n"),
                   F.bit_xor(F.xxhash64("a", "b")).alias("x"))
     .write.parquet(path))
    return edges.sparkSession.read.parquet(path), (seen.get["n"], seen.get["x"])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(least, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(least, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """node, component: the smallest node reachable from each node that has an edge.

    Nodes are of any orderable type. Loops (a node linked to itself), repeated
    edges and edges with a null end are ignored, so a node without other edges
    does not appear.
    """
    a, b = F.col(left), F.col(right)
    current, mark = _stored(edges.where(a != b).select(F.greatest(a, b).alias("a"),
                                                       F.least(a, b).alias("b")).distinct())
    while mark[0]:
        current, after = _stored(_small_star(_large_star(current)))
        if after == mark:
            break
        mark = after
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
