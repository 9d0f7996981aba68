"""Approximate nearest neighbours by cosine, over a neighbour graph built by NN-descent.

A neighbour of a neighbour is likely a neighbour too. Each round deals all vectors into blocks, the
leaves of a random tree, and sends to every block, once each, the neighbours that its members have
so far. There all members meet all vectors sent, those of their neighbours among them, and keep the
nearest ones. Every round grows another tree, so neighbours keep meeting in new company. Rounds end
when few links change. A query then walks the graph greedily from its own neighbours, always on from
the nearest vectors found so far, until a step brings none.

Trees split at medians, so blocks have about the same size however tight a cluster is, and a vector
that very many others are near to is still sent to a block only once. Between tasks, vectors travel
as two bytes per component; all that come close enough to the best ones for that to matter get
their exact score from the original vectors in double precision. Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINKS = 16  # neighbours kept per node
BLOCK = 8192  # nodes of a leaf, about
FIRST_SPLITS = 3  # a smaller table is split as well while leaves have SMALL_BLOCK nodes, for more tasks
SMALL_BLOCK = 1024
SAMPLE = 1 << 16  # nodes that trees are fitted to
LEAF_SAMPLE = 16  # of these, least in a leaf; larger leaves are dealt into blocks at random
MAX_ROUNDS = 12
SETTLED = 0.05  # share of changed links at which building ends
BEAM = 8  # nearest vectors that a search walks on from
CELLS = 1 << 24  # cosines computed at once


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and ``embedding`` as doubles, without vectors that are NULL, zero or hold a NULL
    or non-finite component, and with one row for repeated ids. Of vectors with different numbers
    of components only those with the most frequent one are left, the smaller of two as frequent."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    size = F.size("embedding")
    common = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(size == (common["size"] if common else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def cosine(a: str, b: str) -> Column:
    return _dot(a, b) / F.sqrt(_dot(a, a) * _dot(b, b))


def _coded(nodes: DataFrame) -> DataFrame:
    """node, and its direction as two bytes per component."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)
                codes = np.rint(x / np.abs(x).max(axis=1, keepdims=True) * 32767).astype(np.int16)
                yield pa.record_batch([batch["node"], pa.array([c.tobytes() for c in codes], pa.binary())], ["node", "code"])

    return nodes.select("node", "embedding").mapInArrow(coded, "node long, code binary")


def _directions(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    x = np.frombuffer(b"".join(codes.to_pylist()), np.int16).reshape(len(codes), -1).astype(float)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


class Tree:
    """Halves a sample again and again at the median of a random direction."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.planes, self.medians = random.normal(size=(depth, sample.shape[1])).astype(np.float32), []
        leaf = np.zeros(len(sample), np.int64)
        for level, plane in enumerate(self.planes):
            side = sample @ plane
            self.medians.append(np.array([np.median(side[leaf == k]) if (leaf == k).any() else 0.0 for k in range(2**level)]))
            leaf = 2 * leaf + (side > self.medians[-1][leaf])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(x), np.int64)
        for plane, medians in zip(self.planes, self.medians):
            leaf = 2 * leaf + (x @ plane > medians[leaf])
        return leaf


def _blocks(coded: DataFrame, tree: Tree, seed: int) -> DataFrame:
    """node and block. Leaves of far more than BLOCK nodes are dealt into several blocks."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([batch["node"], pa.array(tree.leaves(_directions(batch["code"])))], ["node", "leaf"])

    placed_nodes = coded.mapInArrow(placed, "node long, leaf long").checkpoint()
    parts = placed_nodes.groupBy("leaf").agg(F.greatest(F.lit(1), F.round(F.count(F.lit(1)) / BLOCK)).alias("parts"))  # at most SAMPLE / LEAF_SAMPLE rows
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts"))
    return placed_nodes.join(F.broadcast(parts), "leaf").select("node", F.struct("leaf", part.alias("part")).alias("block"))


def _nearest_in_block(block: pa.Table) -> pa.Table:
    """node, links, near and the number of new links of every member of a block."""
    node, x = block["node"].to_numpy(), _directions(block["code"])
    order = np.argsort(node)
    members = np.flatnonzero(block["member"].to_numpy())
    before = block["links"].combine_chunks()
    held = before.value_lengths().fill_null(0).to_numpy()[members]
    known = order[np.searchsorted(node, before.flatten().to_numpy(), sorter=order)]  # all were sent
    k, at, columns = min(LINKS, len(node) - 1), 0, []
    step = max(1, CELLS // len(node))
    for first in range(0, len(members), step):
        own = members[first : first + step]
        near = x[own] @ x.T
        near[np.arange(len(own)), own] = -2
        had = held[first : first + step]
        old = np.repeat(np.arange(len(own)), had), known[at : at + had.sum()]
        at += had.sum()
        if k and (had == k).all():
            bar = near[old].reshape(len(own), k).min(axis=1)
        else:
            bar = np.partition(near, len(node) - k, axis=1)[:, len(node) - k] if k else np.full(len(own), 2.0)
        row, column = np.nonzero(near >= bar[:, None])
        best = np.lexsort((node[column], -near[row, column], row))
        row, column = row[best], column[best]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, column = row[kept], column[kept]
        new = ~np.isin(row * len(node) + column, old[0] * len(node) + old[1])
        columns.append((node[own], node[column], near[row, column], np.bincount(row[new], minlength=len(own))))
    nodes, links, near, new = (np.concatenate(c) for c in zip(*columns)) if columns else (np.zeros(0, np.int64),) * 4
    ends = pa.array(np.arange(len(nodes) + 1) * k, pa.int32())
    return pa.table({
        "node": pa.array(nodes), "links": pa.ListArray.from_arrays(ends, pa.array(links)),
        "near": pa.ListArray.from_arrays(ends, pa.array(near, pa.float32())), "new": pa.array(new, pa.int64()),
    })


def neighbour_graph(coded: DataFrame, count: int) -> DataFrame:
    """node, its LINKS nearest nodes found as ``links``, nearest first, and their cosines as ``near``."""
    splits = max(np.ceil(np.log2(max(1, count) / BLOCK)), min(FIRST_SPLITS, np.log2(max(1, count) / SMALL_BLOCK)), 0)
    depth = int(min(splits, np.log2(SAMPLE / LEAF_SAMPLE)))
    sample = _directions(coded.orderBy("node").limit(SAMPLE).select("code").toArrow()["code"]) if count else np.zeros((0, 1), np.float32)
    graph = coded.select("node", F.array().cast("array<long>").alias("links"))
    for seed in range(MAX_ROUNDS):
        blocks = _blocks(coded, Tree(sample, depth, seed), seed)
        members = blocks.join(graph.select("node", "links"), "node").withColumn("member", F.lit(True)).checkpoint()
        sent = members.select("block", F.explode("links").alias("node")).distinct().join(members.select("block", "node"), ["block", "node"], "left_anti")
        everyone = members.unionByName(sent, allowMissingColumns=True).fillna(False, "member").join(coded, "node")
        graph = everyone.groupBy("block").applyInArrow(_nearest_in_block, "node long, links array<long>, near array<float>, new long").checkpoint()
        if depth == 0 or (graph.agg(F.sum("new")).first()[0] or 0) <= SETTLED * LINKS * count:
            break
    return graph.drop("new")


def _scored(pairs: DataFrame) -> DataFrame:
    """q, v and near, the cosine of their codes."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = np.einsum("ij,ij->i", *(_directions(batch[c]) for c in ("a", "b")))
                yield pa.record_batch([batch["q"], batch["v"], pa.array(near, pa.float32())], ["q", "v", "near"])

    return pairs.select("q", "v", "a", "b").mapInArrow(scored, "q long, v long, near float")


def _walk(graph: DataFrame, coded: DataFrame, asked: DataFrame) -> DataFrame:
    """q, v and near of all nodes that greedy searches from the nodes ``asked`` come across."""
    own = graph.join(asked, "node").select(F.col("node").alias("q"), F.explode(F.arrays_zip("links", "near")).alias("l"))
    found = own.select("q", F.col("l.links").alias("v"), F.col("l.near").alias("near"), F.lit(False).alias("walked")).checkpoint()
    starts = coded.join(asked, "node").toDF("q", "a").checkpoint()
    best = Window.partitionBy("q").orderBy(F.desc("near"), "v")
    while True:
        ranked = found.withColumn("_in_beam", F.row_number().over(best) <= BEAM)
        front = ranked.where("_in_beam AND NOT walked").select("q", "v")
        steps = front.join(graph.select(F.col("node").alias("v"), "links"), "v").select("q", F.explode("links").alias("v")).distinct()
        fresh = steps.where("q <> v").join(found, ["q", "v"], "left_anti").join(coded.toDF("v", "b"), "v").join(starts, "q")
        new = _scored(fresh).withColumn("walked", F.lit(False)).checkpoint()
        if new.isEmpty():
            return found
        found = ranked.withColumn("walked", F.expr("walked OR _in_beam")).drop("_in_beam").unionByName(new).checkpoint()


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest rows found for each query.

    ``queries`` tells which rows of ``vectors`` are queries; a row is no candidate for itself.
    Ties go to the smaller vec_id. With fewer than k candidates all are returned. ``k`` can be up to
    LINKS.
    """
    if k > LINKS:
        raise ValueError(f"k is at most {LINKS}")
    rows = usable(vectors).withColumn("node", F.xxhash64("embedding")).checkpoint()
    # Of many equal vectors only the k + 1 smallest ids can ever be among k nearest.
    order = Window.partitionBy("node").orderBy("vec_id")
    members = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1).select("node", "vec_id").checkpoint()
    nodes = rows.groupBy("node").agg(F.min("embedding").alias("embedding")).checkpoint()
    coded = _coded(nodes).checkpoint()
    count, dimensions = nodes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    asked = rows.where(queries).select("node").distinct().checkpoint()
    found = _walk(neighbour_graph(coded, count), coded, asked)

    # Codes are off by half a unit per component at most, and so may the order of cosines be.
    error = 4 * (dimensions or 0) ** 0.5 / 65534
    best = Window.partitionBy("q").orderBy(F.desc("near"), "v")
    limit = F.min(F.when(F.col("_rank") <= k, F.col("near"))).over(Window.partitionBy("q"))
    close = found.withColumn("_rank", F.row_number().over(best)).withColumn("_limit", limit).where(F.col("near") >= F.col("_limit") - error)
    close = close.select("q", "v").unionByName(asked.select(F.col("node").alias("q"), F.col("node").alias("v")))
    scored = close.join(nodes.toDF("q", "a"), "q").join(nodes.toDF("v", "b"), "v").select("q", "v", cosine("a", "b").alias("score"))
    asking = rows.where(queries).select(F.col("node").alias("q"), F.col("vec_id").alias("query_id"))
    named = scored.join(members.toDF("v", "vec_id"), "v").join(asking, "q").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return named.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
