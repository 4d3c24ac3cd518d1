"""Connected components of a graph held as DataFrames.

Edges always point from a larger node to a smaller one. Each pass runs two
steps: first every node hands its larger neighbours to its smallest neighbour,
then its smaller neighbours to the smallest of them. The edge count never grows
and the remaining depth shrinks geometrically, also for long chains in any
order, so the number of passes grows with the logarithm of the longest chain.
When a pass changes nothing, each node points straight at the smallest node of
its component. Passes are checkpointed to the shared checkpoint folder, which
keeps the lineage short and lets a lost executor recompute one pass only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (undirected;
    edges with a null end and loops are ignored). Nodes without edges are their
    own component. Returns one row ``node, component`` per distinct node.
    """
    parents = component_parents(edges)
    return (nodes.select("node").distinct()
            .join(parents.select(F.col("src").alias("node"), F.col("dst").alias("_root")), "node", "left")
            .select("node", F.coalesce("_root", "node").alias("component")))


def component_parents(edges: DataFrame) -> DataFrame:
    """``src, dst`` for each linked node ``src`` that is not the smallest of its component ``dst``."""
    checkpoint_dir(edges.sparkSession)
    current = (edges.where(F.col("src") != F.col("dst"))
               .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
               .distinct().checkpoint())
    before = _fingerprint(current)
    while before[0]:
        current = _to_smaller_parent(_to_smallest_neighbour(current)).distinct().checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Hand the larger neighbours of each node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(smallest, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")))


def _to_smaller_parent(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and hand the other parents to it."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    others = (edges.join(smallest, "src").where(F.col("dst") != F.col("low"))
              .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return others.unionByName(smallest.select("src", F.col("low").alias("dst")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free checksum, to tell whether a pass changed anything."""
    mixed = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(mixed, 32)),
                           F.sum(mixed.bitwiseAND(0xFFFFFFFF))).first())
