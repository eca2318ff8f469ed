"""Connected components of records linked through shared keys.

Randomised contraction: in every round each node moves to the neighbour (or
itself) with the smallest pseudo-random priority, and the edges are rewritten
between the chosen nodes. Whatever the shape of the graph (long chains, stars
with a third of all nodes), the number of nodes still carrying edges shrinks by
a constant factor per round, so the edge tables shrink too and the loop ends on
its own. The moves of the rounds are then replayed backwards to label every node.

Every round is partially aggregated group-bys and equi-joins on small columns;
its tables are written to the shared checkpoint folder, which keeps plans small
and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlens.session import stored


def components_of_edges(edges: DataFrame) -> DataFrame:
    """Edges (a, b) to (node, component), component = smallest node reachable.

    Nodes are values of one orderable type. Loops and repeated edges are fine,
    edges with a NULL end are ignored; nodes without an edge to another node
    are not returned.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    moves = []
    while True:
        edges = stored(edges, "edges")
        if edges.isEmpty():
            break
        # Each edge offers both ends to both ends: a node may also stay where it is.
        offers = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b").select(
            "node", F.explode(F.array("a", "b")).alias("to")
        )
        rank = F.struct(F.xxhash64("to", F.lit(len(moves))).alias("priority"), "to")
        move = stored(offers.groupBy("node").agg(F.min(rank)["to"].alias("to")), "moves")
        moves.append(move)
        edges = (
            edges.join(move.select(F.col("node").alias("a"), F.col("to").alias("new_a")), "a")
            .join(move.select(F.col("node").alias("b"), F.col("to").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    labels = moves.pop()
    while moves:
        onward = labels.select(F.col("node").alias("to"), F.col("to").alias("end"))
        labels = moves.pop().join(onward, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
        labels = stored(labels, "labels")
    smallest = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(smallest, "to").select("node", "component")


def connected_components(memberships: DataFrame) -> DataFrame:
    """(node, key) pairs to (node, component) where component = smallest node id.

    ``node`` must be an orderable id column; ``key`` any groupable column. Each
    key links its nodes through its smallest one; keys held by a single node
    link nothing and never enter the rounds.
    """
    pairs = stored(memberships.select("node", "key").where(F.col("node").isNotNull()).distinct(), "memberships")
    hubs = (
        pairs.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .where("a <> last")
    )
    linked = components_of_edges(pairs.join(hubs, "key").select("a", F.col("node").alias("b")))
    return (
        pairs.select("node").distinct().join(linked, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def with_component_size(components: DataFrame) -> DataFrame:
    """Add the number of nodes of each component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
