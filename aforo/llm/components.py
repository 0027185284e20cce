"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.sources.storage import cut_lineage


def _toward_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of each node on the least of them.

    ``both_ways`` moves larger neighbours; otherwise the smaller ones and the node itself move.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    hung = edges.join(least, "u")
    if both_ways:
        moved = hung.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = hung.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v"))
        )
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (u, v; either direction, loops and repeats allowed).

    Returns (node, component), the component being its least node, for every node
    that isn't itself the least of its component. Alternating star steps end when nothing moves;
    each step's edges are checkpointed.
    """
    current = cut_lineage(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        current = cut_lineage(_toward_least(_toward_least(current, both_ways=True), both_ways=False))
