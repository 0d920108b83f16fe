"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.llm.saved import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect neighbours of every node to the smallest of them (or to the node, if that is smaller).

    With ``larger``, only a node's larger neighbours are moved, else its smaller ones and itself.
    """
    near = edges.select("a", "b")
    if larger:
        near = near.union(edges.select("b", "a"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = near.join(least, "a")
    if larger:
        pairs = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        pairs = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return pairs.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that an edge (``a``, ``b``) of long ids touches.

    Returns ``node`` and ``component``, the smallest node reachable.  Repeated edges, both
    directions and loops are fine, edges with a null end are ignored.  Each step writes its edges to the
    shared folder, so a lost executor costs one step at most.  The number of steps grows
    with the logarithm of the longest path.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = saved(now.filter("a > b and a is not null and b is not null").distinct(), "edges")
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        now = saved(_stars(_stars(now, larger=True), larger=False), "edges")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
