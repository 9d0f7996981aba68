"""Removal of passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else. Every
such string is filed under its anchor: the part of half its length with the smallest hash.
Equal strings have the same anchor at the same place, so only anchors travel, about one per
hundred bytes, each for all strings that share it.

Prefix hashes give the hash of any stretch of a text in one step:

1. An anchor together with all its strings is one stretch. If that stretch occurs twice, all
   its strings repeat. This settles the inside of every repeated passage.
2. What is left are the ends of passages, where an anchor is known from elsewhere but stands in
   different surroundings. Their strings are cut into groups of ``GROUP`` neighbours, and a group
   is judged by the part that its strings have in common in the same way as by an anchor.
3. Only in the few groups that are still open are strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.hashing import BASE, mixed, powers, random_numbers, utf8
from feedpulse.llm.small_tables import broadcast_if_small
from feedpulse.llm.text import text_of

LENGTH = 400
GROUP = 16
PART = 1 << 16  # strings looked at together; bounds the memory for a very long text


class StretchHashes:
    """Hashes of any stretches of a part of a text."""

    def __init__(self, longest: int) -> None:
        self.values = random_numbers(256, 5)
        self.powers = powers(BASE, longest + 1)
        self.inverses = powers(pow(BASE, -1, 2**64), longest + 1)

    def read(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def of_all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:-length]) * self.inverses[:n])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    table = padded.reshape(blocks, width)
    from_left = np.minimum.accumulate(table, axis=1).ravel()
    from_right = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def anchored_strings(data: np.ndarray, length: int, hashes: StretchHashes) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part of a text: anchor and surroundings of its strings as hashes, the first and
    last start of the strings that share the anchor, and where it is."""
    half, place = length // 2, np.uint64(2 * PART - 1)
    for at in range(0, len(data) - length + 1, PART):
        part = data[at : at + PART + length - 1]
        hashes.read(part)
        halves = hashes.of_all(half)
        # Hash and place in one number: the smallest is the leftmost of the smallest hashes.
        ranked = (halves & ~place) | np.arange(len(halves), dtype=np.uint64)
        anchor = (sliding_minimum(ranked, length - half + 1) & place).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        around = hashes.of(first, last + length) ^ mixed((anchor[first] - first).astype(np.uint64) + np.uint64(1))
        yield halves[anchor[first]], around, first + at, last + at, anchor[first] + at


PLACES = ("text_key", "anchor", "around", "first", "last", "at")


def _longs(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(a.view(np.int64) for a in arrays)]))


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """One row of PLACES per anchor of every text."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = StretchHashes(PART + length)
        for batch in batches:
            data, offsets = utf8(batch["text"])
            keys = batch["text_key"].to_numpy()
            found: list[tuple[np.ndarray, ...]] = []
            for key, a, b in zip(keys, offsets[:-1], offsets[1:]):
                for part in anchored_strings(data[a:b], length, hashes):
                    found.append((np.full(len(part[0]), key), *part))
            columns = list(zip(*found)) or [[]] * 6
            yield pa.record_batch([_longs(list(c)) for c in columns], list(PLACES))

    return texts.mapInArrow(anchored, ", ".join(f"{name} long" for name in PLACES))


def _groups(texts: DataFrame, length: int, size: int) -> DataFrame:
    """One row of PLACES per group of ``size`` strings within the ``stretches`` of a text.

    Groups lie at fixed distances from the stretch's anchor, so equal strings are in equal groups.
    What all strings of a group have in common takes the anchor's part."""

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = StretchHashes(PART + length)
        for batch in batches:
            data, offsets = utf8(batch["text"])
            found: list[tuple[np.ndarray, ...]] = []
            for key, a, stretches in zip(batch["text_key"].to_pylist(), offsets, batch["stretches"].to_pylist()):
                for stretch in stretches:
                    begin, last, at = stretch["first"], stretch["last"], stretch["at"]
                    hashes.read(data[a + begin : a + last + length])
                    group = (at - np.arange(begin, last + 1)) // size
                    first = np.flatnonzero(np.diff(group, prepend=-1))
                    final = np.append(first[1:], len(group)) - 1
                    # A group may be cut short by its stretch; what its strings share is not.
                    latest = at - begin - group[first] * size
                    core = hashes.of(latest, latest - size + 1 + length) ^ mixed(group[first].astype(np.uint64) + np.uint64(1))
                    around = hashes.of(first, final + length) ^ mixed((at - begin - first).astype(np.uint64) + np.uint64(1))
                    found.append((np.full(len(first), key), core, around, first + begin, final + begin, np.full(len(first), at)))
            columns = list(zip(*found)) or [[]] * 6
            yield pa.record_batch([_longs(list(c)) for c in columns], list(PLACES))

    return texts.mapInArrow(grouped, ", ".join(f"{name} long" for name in PLACES))


def _settled(places: DataFrame, copies_count: bool) -> tuple[DataFrame, DataFrame]:
    """Places whose surroundings occur twice, and one stretch for each of the surroundings of an
    anchor that has several. With ``copies_count``, equal places in equal texts are two places."""
    places = places.checkpoint()
    stretch = F.struct("text_key", "first", "last", "at")
    times = F.count(F.lit(1)) if copies_count else F.when(F.min(stretch) < F.max(stretch), 2).otherwise(1)
    settings = places.groupBy("anchor", "around").agg(times.alias("n"), F.min(stretch).alias("s"))
    shared = settings.groupBy("anchor").agg(F.sum("n").alias("n_anchor"), F.count(F.lit(1)).alias("n_settings")).where("n_anchor > 1")
    settings = settings.join(shared, "anchor").checkpoint()
    inside = places.join(settings.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    stretches = settings.where("n_settings > 1").groupBy("s.text_key").agg(F.collect_list(F.struct("s.first", "s.last", "s.at")).alias("stretches"))
    return inside.select("text_key", "first", "last"), stretches


def _joined(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The few texts that have rows in ``found``, with them. Only the keys are ever broadcast, and
    only the texts that match are shuffled."""
    found = found.checkpoint()
    return texts.join(broadcast_if_small(found.select("text_key")), "text_key", "left_semi").join(found.hint("merge"), "text_key")


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """text_key, first, last: ranges of starts of strings that occur more than once."""
    texts = docs.select(F.xxhash64(text_of()).alias("text_key"), text_of().alias("text"))
    found, stretches = _settled(_anchors(texts, length), copies_count=True)
    for size in (GROUP, 1):
        more, stretches = _settled(_groups(_joined(texts, stretches), length, size), copies_count=False)
        found = found.unionByName(more)
    return found


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay, of every document.

    Texts are judged as they come in: if a passage occurs twice, both go. The kept bytes of a
    text may start or end within a character. A NULL text is empty.
    """
    ranges = (
        repeated_strings(docs, length).groupBy("text_key")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("ranges"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            rows = []
            for a, b, found in zip(offsets[:-1], offsets[1:], batch["ranges"].to_pylist()):
                kept, at, spans = [], 0, 0
                for r in found or ():
                    if r["first"] > at or not spans:
                        kept.append(data[a + at : a + r["first"]].tobytes())
                        spans += 1
                    at = max(at, r["last"] + length)
                kept.append(data[a + at : b].tobytes())
                rows.append((int(b - a), spans, b"".join(kept)))
            sizes, spans, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), F.xxhash64(text_of()).alias("text_key"))
    ranges = ranges.checkpoint()
    whole = keyed.join(broadcast_if_small(ranges.select("text_key")), "text_key", "left_anti")
    marked = _joined(keyed, ranges).unionByName(whole, allowMissingColumns=True).select("doc_id", "text", "ranges")
    return marked.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
