"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.session import checkpoint_root


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable.  Edges are undirected; loops,
    repeats and edges with a null end are ignored.  Each round hangs every node's
    larger neighbours on its smallest one, then does the same for its smaller
    neighbours, which leaves one star per component after a number of rounds that
    grows with the logarithm of the graph.  A round aggregates with ``min`` and
    joins on nodes, so no task holds a whole neighbourhood, and is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    ends = F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    current = (edges.filter(F.col(left) != F.col(right)).select(*ends).distinct().checkpoint())
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # u > v in every row of current.
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (current.select(F.col("v").alias("u"), F.col("u").alias("v"))
                  .join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        up = larger.filter("u != v").distinct()
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        smaller = up.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = (smaller.unionByName(lowest.select("u", F.col("m").alias("v")))
                   .filter("u != v").distinct().checkpoint())
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
