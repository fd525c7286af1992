"""Connected components of a graph given as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Each pass shrinks the graph by a constant factor, so even a long
chain takes a logarithmic number of passes.

Tables are materialized before they are joined. This truncates the lineage and gives adaptive query
execution accurate sizes, so it can split the skewed partition of a high-degree node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from stitchwork.sources.folders import Scratch

# Edges often point to the smallest node of a component. Ranking nodes by ID contracts such star
# graphs in one pass, whereas a random order would only halve them on each pass.
_ORDERED_PASSES = 2


def _normalize_edges(pairs_df: DataFrame) -> DataFrame:
    return (
        pairs_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's leader: the lowest-ranked of itself and its neighbours in this pass."""

    def rank_node(endpoint: str):
        rank = (
            lit(0)
            if iteration < _ORDERED_PASSES
            else xxhash64(endpoint, lit(iteration))
        )
        return struct(rank, col(endpoint).alias("node"))

    min_endpoint = least(rank_node("a"), rank_node("b")).alias("first")
    endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def connected_components(pairs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node in its ``component``.

    Self-loops are ignored. The result is backed by tables in ``scratch``.
    """
    edges_df = scratch.store(_normalize_edges(pairs_df))
    leaders_by_pass = []
    for iteration in count():
        leaders_df = scratch.store(_select_leaders(edges_df, iteration))
        leaders_by_pass.append(leaders_df)
        for endpoint in "ab":
            edges_df = edges_df.join(leaders_df.toDF(endpoint, "leader"), endpoint)
            edges_df = edges_df.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges_df = scratch.store(_normalize_edges(edges_df))
        if edges_df.isEmpty():
            break
    # A leader that is absent from later passes had no edges left, so its label is final.
    labels_df = leaders_by_pass[-1]
    for leaders_df in reversed(leaders_by_pass[:-1]):
        joined_df = leaders_df.join(labels_df.toDF("leader", "final"), "leader", "left")
        labels_df = joined_df.select(
            "node", coalesce("final", "leader").alias("leader")
        )
    if len(leaders_by_pass) <= _ORDERED_PASSES:
        return labels_df.toDF("node", "component")
    labels_df = scratch.store(labels_df)
    min_nodes_df = scratch.store(
        labels_df.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return labels_df.join(min_nodes_df, "leader").select("node", "component")
