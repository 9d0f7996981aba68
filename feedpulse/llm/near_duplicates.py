"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct set of shingles gets a signature of independent minimum hashes. The forest is
a few sorted orders of all signatures, each starting at other hashes. Sets that share a long
prefix in one order lie next to each other there, so every set's closest neighbours in each
order are its candidates, as long as they share at least ``MIN_DEPTH`` hashes. Where many sets
agree on a prefix, the neighbours are those that agree even deeper.

A run of sets with the same ``MIN_DEPTH`` hashes can be longer than its members' neighbourhoods.
Its members are also compared with its hub, the one with most links: edited copies of one text
are often alike only through that text. Where a run still holds several components, every set
outside its largest component is compared with the whole run, block by block, so that no pair
with a common prefix is left out and no run is gathered in one task.

Candidates are confirmed on their full shingle sets. Documents with equal sets count as one
throughout, and components are found over distinct sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.hashing import mixed, random_numbers, utf8, word_bounds, word_hashes
from feedpulse.llm.small_tables import broadcast_if_small
from feedpulse.operators.graph import star_edges

ORDERS = 20
MIN_DEPTH = 4  # hashes; a pair at similarity 0.8 shares this many in one of 20 orders with 0.99997
MAX_DEPTH = 8
NEIGHBOURS = 3
BLOCK_SETS = 500  # sets on each side of a comparison of blocks
COLUMNS = 4096  # shingles compared at once


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, ascending, without regard to the case of A-Z.

    A shingle is ``size`` words in a row; a text with fewer words is one shingle, and one
    without words has none."""
    data, offsets = utf8(texts)
    starts, ends = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends, ignore_case=True)
    first = np.searchsorted(starts, offsets)
    factors = random_numbers(size, 2) | np.uint64(1)
    for a, b in zip(first[:-1], first[1:]):
        own = hashes[a:b]
        n = min(size, len(own))
        if n:
            sums = sum(own[k : len(own) - n + 1 + k] * factors[k] for k in range(n))
            yield np.unique(mixed(sums))
        else:
            yield own


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def signature(shingles: np.ndarray, factors: np.ndarray) -> bytes:
    """The upper halves of the minimum of each hash function, big-endian so that bytes sort as numbers."""
    low = np.full(len(factors), np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 1024):
        low = np.minimum(low, (shingles[at : at + 1024] * factors[:, None]).min(axis=1))
    return (low >> np.uint64(32)).astype(">u4").tobytes()


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """text_key, doc_id, n_shingles, set_id and signature of every document; the last two are
    NULL without a word."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = random_numbers(ORDERS * MIN_DEPTH, 3) | np.uint64(1)
        for batch in batches:
            rows = [(len(s), set_id(s), signature(s, factors)) if len(s) else (0, None, None) for s in shingle_sets(batch["text"], shingle_words)]
            sizes, ids, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["text_key"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary())],
                ["text_key", "doc_id", "n_shingles", "set_id", "signature"],
            )

    rows = docs.select(F.xxhash64("text").alias("text_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(sketched, "text_key long, doc_id long, n_shingles long, set_id long, signature binary")


def forest(sets: DataFrame) -> DataFrame:
    """set_id and place of every set in each order; a place is the order and its first hashes."""
    turned = F.expr(f"concat(signature, substring(signature, 1, {4 * MAX_DEPTH}))")
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1)))
    return sets.select("set_id", turned.alias("hashes"), orders.alias("k")).select(
        "set_id", F.expr(f"concat(unhex(lpad(hex(k), 2, '0')), substring(hashes, k * {4 * MIN_DEPTH} + 1, {4 * MAX_DEPTH}))").alias("place")
    )


def candidates(sets: DataFrame) -> DataFrame:
    """Pairs (u, v), u < v, of sets that are close neighbours in one of the forest's orders, and
    rows with only ``run``, the common beginning of places among which pairs may be missing.

    Those are runs longer than a neighbourhood, and runs at the places where orders are cut
    into ranges.
    """
    width = 1 + 4 * MIN_DEPTH

    def runs(places: np.ndarray) -> pa.RecordBatch:
        found = pa.array({place[:width].tobytes() for place in places}, pa.binary())
        return pa.record_batch([pa.nulls(len(found), pa.int64()), pa.nulls(len(found), pa.int64()), found], ["u", "v", "run"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places = np.zeros(0, np.int64), np.zeros((0, 1 + 4 * MAX_DEPTH), np.uint8)
        for batch in batches:
            old = len(ids)
            ids = np.concatenate([ids, batch["set_id"].to_numpy()])
            places = np.concatenate([places, utf8_free(batch["place"]).reshape(-1, places.shape[1])])
            if not old:
                yield runs(places[:1])
            for step in range(1, NEIGHBOURS + 2):
                at = np.arange(max(old, step), len(ids))
                at = at[(places[at, :width] == places[at - step, :width]).all(axis=1)]
                if step > NEIGHBOURS:
                    yield runs(places[at])
                else:
                    a, b = ids[at], ids[at - step]
                    yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.nulls(len(at), pa.binary())], ["u", "v", "run"])
            ids, places = ids[-NEIGHBOURS - 1 :], places[-NEIGHBOURS - 1 :]
        yield runs(places[-1:])

    in_order = forest(sets).repartitionByRange("place", "set_id").sortWithinPartitions("place", "set_id")
    return in_order.mapInArrow(neighbours, "u long, v long, run binary").distinct()


def utf8_free(column: pa.Array) -> np.ndarray:
    """The bytes of a binary column, end to end."""
    column = column.cast(pa.large_binary())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[column.offset] : offsets[column.offset + len(column)]]


def full_sets(wanted: DataFrame, docs: DataFrame, sketches: DataFrame, shingle_words: int) -> DataFrame:
    """set_id and shingles of the wanted sets, made again from one text of each."""
    keys = sketches.join(wanted.distinct(), "set_id").groupBy("set_id").agg(F.min("text_key").alias("text_key")).select("text_key").distinct()

    def as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], shingle_words))
            values = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            yield pa.record_batch([pa.array([set_id(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(ends, values)], ["set_id", "shingles"])

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(broadcast_if_small(keys), "text_key", "left_semi")
    return texts.mapInArrow(as_sets, "set_id long, shingles array<long>").dropDuplicates(["set_id"]).checkpoint()


def confirmed(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose sets' intersection holds at least ``percent`` of their union."""
    sets = full_sets(pairs.select(F.explode(F.array("u", "v")).alias("set_id")), docs, sketches, shingle_words)
    both = pairs.join(sets.toDF("u", "a"), "u").join(sets.toDF("v", "b"), "v")
    shared = F.size(F.array_intersect("a", "b"))
    return both.select("u", "v", shared.alias("n"), (F.size("a") + F.size("b") - shared).alias("all")).where(
        F.col("n") * 100 >= F.col("all") * percent
    ).select("u", "v")


def hub_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (u, v), u < v, of each run's members with the one that has most links."""
    degrees = links.select(F.explode(F.array("u", "v")).alias("set_id")).groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
    hubs = members.join(degrees, "set_id").groupBy("run").agg(F.max(F.struct("n", "set_id"))["set_id"].alias("hub"))
    both = members.join(broadcast_if_small(hubs), "run").where("set_id != hub")
    return both.select(F.least("set_id", "hub").alias("u"), F.greatest("set_id", "hub").alias("v")).distinct()


def shared_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``a`` has in common with each of ``b``."""
    shared = np.zeros((len(a), len(b)), np.int64)
    flat = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x])) for x in (a, b)]
    common = np.intersect1d(flat[0][0], flat[1][0])
    places = [(np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0)), values, rows) for values, rows in flat]
    for start in range(0, len(common), COLUMNS):
        there = []
        for (at, values, rows), n in zip(places, shared.shape):
            own = (at >= start) & (at < start + COLUMNS) & (common[at] == values)
            there.append(np.zeros((n, min(COLUMNS, len(common) - start)), np.float32))
            there[-1][rows[own], at[own] - start] = 1
        shared += (there[0] @ there[1].T).astype(np.int64)
    return shared


def missing_links(members: DataFrame, roots: DataFrame, docs: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Pairs (u, v) of components' roots that are linked by two sets of one run."""
    rooted = members.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")).checkpoint()
    parts = rooted.groupBy("run", "root").agg(F.count(F.lit(1)).alias("n"))
    split = parts.groupBy("run").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("largest")).where("n > largest.n")
    blocks = split.select(
        "run",
        F.col("largest.root").alias("largest"),
        F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_SETS).alias("n_a"),
        F.ceil(F.col("n") / BLOCK_SETS).alias("n_b"),
    )
    open_ = rooted.join(broadcast_if_small(blocks), "run").checkpoint()

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(n))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    outside = open_.where("root != largest").select("run", "set_id", "root", F.lit(True).alias("outside"), block("n_a").alias("a"), every("n_b").alias("b"))
    whole = open_.select("run", "set_id", "root", F.lit(False).alias("outside"), every("n_a").alias("a"), block("n_b").alias("b"))
    sets = full_sets(open_.select("set_id"), docs, sketches, shingle_words)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: tuple[list, list] = ([], [])
        for batch in batches:
            values, ends = batch["shingles"].flatten().to_numpy(), np.cumsum(batch["shingles"].value_lengths().to_numpy())
            for root, is_outside, own in zip(batch["root"].to_pylist(), batch["outside"].to_pylist(), np.split(values, ends[:-1])):
                sides[not is_outside].append((root, own))
        if all(sides):
            (root_a, a), (root_b, b) = (zip(*side) for side in sides)
            shared = shared_shingles(a, b)
            union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b]) - shared
            i, j = np.nonzero(shared * 100 >= union * percent)
            pairs = np.stack([np.array(root_a)[i], np.array(root_b)[j]], axis=1)
            pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])

    cells = outside.unionByName(whole).join(sets, "set_id")
    return cells.groupBy("run", "a", "b").applyInArrow(compared, "u long, v long").distinct()


def rooted_stars(links: DataFrame) -> DataFrame:
    """set_id and root, the smallest set of its component, of every linked set."""
    stars = star_edges(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))))
    return stars.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root")).withColumnRenamed("u", "set_id")


def components(docs: DataFrame, sketches: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """set_id and root of every set that is linked with another."""
    sets = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("signature").alias("signature")).checkpoint()
    found = candidates(sets).checkpoint()
    pairs = found.where("run IS NULL").select("u", "v")
    links = confirmed(pairs, docs, sketches, shingle_words, percent).checkpoint()
    places = forest(sets).select("set_id", F.substring("place", 1, 1 + 4 * MIN_DEPTH).alias("run"))
    members = places.join(broadcast_if_small(found.where("run IS NOT NULL").select("run")), "run", "left_semi").checkpoint()
    further = hub_pairs(members, links).join(pairs, ["u", "v"], "left_anti").checkpoint()
    links = links.unionByName(confirmed(further, docs, sketches, shingle_words, percent)).checkpoint()
    roots = rooted_stars(links).checkpoint()
    missing = missing_links(members, roots, docs, sketches, shingle_words, percent).checkpoint()
    if missing.isEmpty():
        return roots
    return rooted_stars(roots.where("set_id != root").toDF("u", "v").unionByName(missing))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and ``kept`` of every document.

    Documents whose shingle sets overlap by ``percent`` are linked; a component is all that
    can be reached over links and its id the smallest doc_id in it, which is the one kept.
    Documents without a word are linked with nothing. Rows with the same doc_id are kept or
    dropped together; a row without doc_id is kept only if no document in its component has one.
    """
    sketches = sketch(docs, shingle_words).checkpoint()
    roots = components(docs, sketches, shingle_words, percent)
    rooted = (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(roots, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    )
    groups = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    component = F.coalesce("least", "doc_id")
    return rooted.join(groups.where("n > 1").drop("n"), "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with exactly one row of each component left, whatever their doc_ids.

    It is the one with the smallest doc_id, or any if none has one. Rows without a word all stay.
    """
    sketches = sketch(docs, shingle_words).checkpoint()
    roots = components(docs, sketches, shingle_words, percent)
    rows = sketches.where("set_id IS NOT NULL").join(roots, "set_id", "left").withColumn("row_key", F.xxhash64("text_key", "doc_id"))
    rows = rows.groupBy("row_key", F.coalesce("root", "set_id").alias("root")).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "row_key", "n"))
    kept = rows.groupBy("root").agg(first.alias("first")).select("first.row_key", "first.n").checkpoint()
    repeated = kept.where("n > 1").select("row_key")
    surplus = rows.join(kept, "row_key", "left_anti").select("row_key")

    key = F.xxhash64(F.xxhash64("text"), F.col("doc_id").cast("long"))
    gone = broadcast_if_small(surplus.unionByName(repeated))
    left = docs.join(gone, key == gone["row_key"], "left_anti")
    if repeated.isEmpty():
        return left
    again = broadcast_if_small(repeated)
    copies = docs.join(again, key == again["row_key"], "left_semi").select(key.alias("row_key"), F.struct(*docs.columns).alias("row"))
    return left.unionByName(copies.groupBy("row_key").agg(F.first("row").alias("row")).select("row.*"))
