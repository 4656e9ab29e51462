"""Connected components of a large undirected graph with DataFrame joins.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
few aggregates and joins, the number of rounds grows with the logarithm of the
component size rather than its diameter, and no node's neighbourhood is ever
collected into one row.  Each round's edge set is written to the session's
checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src"), F.col("dst")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour-or-self."""
    adj = _both_ways(edges)
    least = adj.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = (adj.filter(F.col("dst") > F.col("src")).join(least, "src")
           .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).filter(F.col("dst") <= F.col("src"))
    least = adj.groupBy("src").agg(F.min("dst").alias("m"))
    nbrs = adj.join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    selves = least.select(F.col("src"), F.col("m").alias("dst"))
    out = nbrs.unionByName(selves)
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and hash sum, equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (any
    direction, repeats allowed).  Returns ``node, component``.  Node ids must
    be comparable (strings compare in code-point order).
    """
    current = cut_lineage(
        edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "components")
    seen = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(current)), "components")
        before, seen = seen, _fingerprint(nxt)
        current = nxt
        if seen == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At convergence every component is a star around its smallest node.
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    all_nodes = nodes.select("node").distinct()
    return (all_nodes.join(labels.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
