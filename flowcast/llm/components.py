"""Connected components of an undirected graph by alternating large-star and small-star steps.

Each step is one aggregation and one join over the edges. A node's least neighbour is
found by a partial aggregation, and the joins are plain ones that adaptive execution
splits where one node has very many edges, so no task holds a node's whole neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.workspace import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the least node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them; edges run from the larger node."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.withColumnRenamed("least", "v")).distinct()


def connected_components(edges: DataFrame, space: Workspace, name: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge, ``component`` being the least node it reaches.

    ``edges`` has two integer columns ``u`` and ``v`` in any order; loops, repeated edges and
    edges with a null end are ignored. No edges give an empty result.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges, state, step = space.keep(edges, f"{name}-0"), None, 0
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if tuple(row) == state or not row[0]:
            break
        state, step = tuple(row), step + 1
        edges = space.keep(_small_star(_large_star(edges)), f"{name}-{step}")
        if step > 1:
            space.drop(f"{name}-{step - 2}")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
