"""Connected communities of the messenger contact graph.

Nodes are every sender and every non-NULL receiver; an edge links two different users
who exchanged a message in either direction. Components are found with the alternating
*large-star* / *small-star* edge rewriting of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), which converges in O(log^2 n) rounds on any graph.
Each round is a pair of grouped minimums and joins on the edge list - no node's
neighbourhood is ever collected into one task - and the edge list is checkpointed after
each round to the shared checkpoint folder, so lineage stays short and a lost executor
only reruns the current round.

Once a component collapses towards a star, its centre has an edge to every other member,
so the centre is a hot key holding a whole component. No step relies on a partitioning
kept between rounds: the per-node minimum is partially aggregated before its shuffle,
the join of edges to those minima is an inner shuffle join that adaptive execution
splits when one node's edges dominate a partition, and duplicate edges are dropped with a
map-side partial aggregate keyed on both ends. Convergence is detected with an
order-free fingerprint of the edge set and confirmed exactly once.

At convergence every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats.

    The repeats are dropped by an aggregate on (u, v), partially applied before its
    shuffle, so a node with many edges is spread over partitions by its neighbours.
    """
    e = edges.where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _signature(edges: DataFrame) -> tuple[int, int]:
    """Order-free fingerprint of an edge set: its size and the sum of 64-bit edge hashes."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's closed neighbourhood.

    Takes undirected edges and returns each new link once, from the larger node down to
    the smaller: the only direction the following small-star step reads.
    """
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        edges.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(down: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them.

    Takes each edge once, from its larger node u down to v, and returns undirected edges.
    """
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = low.select("u", F.col("m").alias("v"))
    return _undirected(linked.unionByName(centre))


def contact_edges(messages: DataFrame) -> DataFrame:
    """Undirected contact edges (u, v), both directions, self-messages and NULLs dropped.

    Messages are first reduced to distinct unordered pairs, partially aggregated where
    they are read, so repeated messages and a much-messaged account's traffic are not
    shuffled row by row.
    """
    pairs = (
        messages.where(F.col("receiver_id").isNotNull() & (F.col("user_id") != F.col("receiver_id")))
        .select(
            F.least("user_id", "receiver_id").alias("u"),
            F.greatest("user_id", "receiver_id").alias("v"),
        )
        .distinct()
    )
    return pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def star_edges(edges: DataFrame) -> DataFrame:
    """Rewrite an undirected edge list until every component is a star on its minimum."""
    current = edges.checkpoint()
    signature = _signature(current)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_signature = _signature(nxt)
        # Equal fingerprints almost surely mean equal sets; confirm exactly once.
        if nxt_signature == signature and nxt.exceptAll(current).limit(1).count() == 0:
            return nxt
        current, signature = nxt, nxt_signature


def messenger_contact_components(messages: DataFrame) -> DataFrame:
    """user_id, component_id (smallest id in the component), component_size."""
    nodes = (
        messages.select(F.col("user_id").alias("node"))
        .unionByName(messages.where(F.col("receiver_id").isNotNull()).select(F.col("receiver_id").alias("node")))
        .distinct()
    )
    stars = star_edges(contact_edges(messages))
    centre = stars.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component_id"))
    labelled = nodes.join(centre, nodes["node"] == centre["u"], "left").select(
        F.col("node").alias("user_id"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("user_id", "component_id", "component_size")


# DuckDB statement of the definition: the smallest node reachable from each node.

MESSENGER_CONTACT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id AS a, reciever_id AS b FROM message_actions
  WHERE reciever_id IS NOT NULL AND user_id <> reciever_id
  UNION
  SELECT DISTINCT reciever_id, user_id FROM message_actions
  WHERE reciever_id IS NOT NULL AND user_id <> reciever_id),
nodes AS (SELECT user_id AS n FROM message_actions
          UNION SELECT reciever_id FROM message_actions WHERE reciever_id IS NOT NULL),
reach(n, r) AS (SELECT n, n FROM nodes
                UNION SELECT reach.n, e.b FROM reach JOIN e ON reach.r = e.a),
comp AS (SELECT n AS user_id, min(r) AS component_id FROM reach GROUP BY n)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
