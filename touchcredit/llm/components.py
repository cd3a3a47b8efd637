"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Edges (a, b) of longs to (node, component): the smallest node that each node is joined to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    edges end as stars around the smallest nodes after few rounds. Nodes without
    an edge to another node are left out. A node's neighbours are never gathered:
    each step is a minimum per node and a join.
    """
    current = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = _mark(current)
    while mark[0]:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stored(smaller.union(lowest).distinct(), "links")
        before, mark = mark, _mark(current)
        if before == mark:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())


def _mark(edges: DataFrame) -> tuple:
    """Count and checksum; equal for equal edges in any order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
