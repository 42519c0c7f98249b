"""Graph algorithms whose iteration count grows only logarithmically with path length.

Each iteration uses joins and aggregates and ends in a checkpoint. Adjacency lists are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_sync.functions import money
from ledger_sync.operators.keyed import join_per_key, union_all
from ledger_sync.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in undirected edges ``(node, other)`` with its ``component``, the smallest connected node.

    Nodes may be of any orderable type. This is the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count.
    """
    node = F.col("node")
    other = F.col("other")
    min_node = F.col("low")
    canonical_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint(canonical_edges.filter(node != other).distinct())
    while True:
        symmetric = edges.select(
            F.inline(F.array(_edge(node, other), _edge(other, node)))
        )
        bounds = symmetric.groupBy("node").agg(
            F.least(node, F.min(other)).alias("low"), F.max(other).alias("high")
        )
        bounds = checkpoint(bounds)
        # A component has converged when its smallest node is the only neighbour of every other node.
        if bounds.filter("low < node AND low < high").isEmpty():
            return bounds.select("node", min_node.alias("component"))

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_mins = bounds.select(node.alias("other"), min_node)
        large_star_edges = join_per_key(edges, large_star_mins, ["other"]).select(
            node, min_node.alias("other")
        )
        # Small-star: do the same for the node itself and its smaller neighbours.
        small_star_mins = large_star_edges.groupBy("node").agg(
            F.min(other).alias("low")
        )
        small_star_edges = join_per_key(
            large_star_edges, small_star_mins, ["node"]
        ).select(
            F.when(other == min_node, node).otherwise(other).alias("node"),
            min_node.alias("other"),
        )
        edges = checkpoint(small_star_edges.distinct())


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow edges ``(node, target, amount)``, at most one per node, to the first node with no outgoing edge.

    Returns each source ``node`` with that ``root``, its ``depth`` in edges, and the total ``amount`` along the
    path. Nodes whose path reaches a cycle are excluded. Each iteration doubles the distance covered (pointer
    jumping), so if an iteration resolves no path, only such nodes remain.
    """
    paths = checkpoint(
        edges.selectExpr("node", "target", "1L AS depth", "amount", "false AS ended")
    )
    jump_length = 1
    while True:
        next_paths = paths.select(
            F.col("node").alias("target"), F.struct("*").alias("next")
        )
        extended_paths = join_per_key(
            paths.filter("NOT ended"), next_paths, ["target"], "left"
        ).select(
            "node",
            F.coalesce("next.target", "target").alias("target"),
            F.expr("depth + coalesce(next.depth, 0) AS depth"),
            F.nvl2(
                "next", money.add(F.col("amount"), F.col("next.amount")), "amount"
            ).alias("amount"),
            F.expr("next IS NULL OR next.ended AS ended"),
        )
        paths = checkpoint(union_all([paths.filter("ended"), extended_paths]))
        if paths.filter(f"ended AND depth >= {jump_length}").isEmpty():
            return paths.filter("ended").selectExpr(
                "node", "target AS root", "depth", "amount"
            )
        jump_length *= 2


def _edge(node: Column, other: Column) -> Column:
    return F.struct(node.alias("node"), other.alias("other"))
