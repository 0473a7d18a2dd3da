"""Reachability over an edge table by breadth-first expansion, one join per level.

Every level joins the newest frontier with the edges and drops pairs already seen with an anti
join, so each pair is produced once, at its shortest distance, and cycles end the walk. The frontier
and the seen set are checkpointed each level, which keeps the lineage short and makes a lost
executor recompute one level, not the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.session import broadcast_if_small, checkpoint_counted

# Two-hop rounds are used while the two-hop edge list stays within this factor of the edge list.
TWO_HOP_GROWTH = 4


def reachable(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Nodes reachable over one or more edges from each start.

    `edges(src, dst)`; `starts(key, node)`. Returns `key, node, depth` with depth the length of the
    shortest path (>= 1). A start on a cycle reaches itself.

    Breadth-first in rounds of two levels when the two-hop edge list is not much larger than the
    edge list: the nodes at depth D+1 are the one-hop successors, and those at depth D+2 the two-hop
    successors, of the nodes first reached at depth D (a shortest path passes a node of every
    depth), each minus what is already seen. Every round is checkpointed on its own, so the plan of
    the next round is a union of small checkpointed scans and the total written is the result size.
    Row counts of the checkpoints decide whether edge lists and the seen set are broadcast.
    """
    e = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    e, n_edges = checkpoint_counted(e)
    e_join = broadcast_if_small(e, n_edges)
    first = e.alias("a").join(e_join.alias("b"), F.col("a.dst") == F.col("b.src")).select(
        F.col("a.src").alias("src"), F.col("b.dst").alias("dst")
    ).distinct()
    e2, n_two = checkpoint_counted(first)
    two_hop = n_two <= TWO_HOP_GROWTH * max(n_edges, 1)
    e2_join = broadcast_if_small(e2, n_two)

    def step(nodes: DataFrame, hop: DataFrame, depth: int) -> DataFrame:
        return nodes.join(hop, F.col("node") == F.col("src")).select("key", F.col("dst").alias("node"), F.lit(depth).alias("depth"))

    start_nodes = starts.select("key", "node")
    found = step(start_nodes, e_join, 1)
    if two_hop:
        found = found.unionByName(step(start_nodes, e2_join, 2))
    frontier, last = checkpoint_counted(found.groupBy("key", "node").agg(F.min("depth").alias("depth")))
    levels = [frontier]
    n_seen = last
    depth = 2 if two_hop else 1
    while last > 0:
        # Expand only the nodes first reached at the deepest level of the previous round.
        base = frontier.where(F.col("depth") == depth).select("key", "node")
        seen = levels[0].select("key", "node")
        for level in levels[1:]:
            seen = seen.unionByName(level.select("key", "node"))
        found = step(base, e_join, depth + 1)
        if two_hop:
            found = found.unionByName(step(base, e2_join, depth + 2))
        frontier, last = checkpoint_counted(
            found.groupBy("key", "node").agg(F.min("depth").alias("depth")).join(broadcast_if_small(seen, n_seen), ["key", "node"], "left_anti")
        )
        depth += 2 if two_hop else 1
        if last:
            n_seen += last
            levels.append(frontier)
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All pairs (src, dst, depth) with dst reachable from src over one or more edges."""
    starts = edges.select(F.col("src").alias("key"), F.col("src").alias("node")).where(F.col("key").isNotNull()).distinct()
    return reachable(edges, starts).select(F.col("key").alias("src"), F.col("node").alias("dst"), "depth")


def reachable_by_doubling(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """`key, node` for every node reachable over one or more edges from each start, without distances.

    For long paths in graphs without cycles, such as commit histories: a line of a thousand links takes ten rounds. Round
    k has the links over exactly 2^k edges. What is known so far follows them, which doubles its reach, and the links
    are joined with themselves.
    """
    hops, left = checkpoint_counted(edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    n_edges, span = left, 1
    known = starts.select("key", "node", F.lit(True).alias("start")).distinct()
    while left and span <= n_edges:  # no path without a cycle is longer than the number of edges
        far = known.join(broadcast_if_small(hops, left), F.col("node") == F.col("src")).select("key", F.col("dst").alias("node"), F.lit(False).alias("start"))
        known, _ = checkpoint_counted(known.union(far).groupBy("key", "node").agg(F.min("start").alias("start")))
        twice = hops.alias("a").join(broadcast_if_small(hops, left).alias("b"), F.col("a.dst") == F.col("b.src"))
        hops, left = checkpoint_counted(twice.select("a.src", "b.dst").distinct())
        span *= 2
    return known.where("not start").select("key", "node")
