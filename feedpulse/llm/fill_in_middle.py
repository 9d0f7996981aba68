"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two boundaries between units (lines or characters) and its parts change places,
each behind a mark. The places of the cuts come from a wavelet matrix over the classes of the
text's bytes. It tells how many bytes of a class stand before any place, and boundaries are
counted by adding such ranks: a line ends with a line feed, a character begins with any byte that
doesn't continue one. As these counts never fall, bisection on them finds the place of the k-th
boundary, for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.hashing import utf8
from feedpulse.llm.text import text_of

LINE_FEED, CONTINUATION, OTHER = range(3)
#: Classes whose bytes are counted to find the k-th boundary between units.
UNITS = {"lines": (LINE_FEED,), "characters": (LINE_FEED, OTHER)}
MARKS = ("<P>", "<S>", "<M>")
PART_BYTES = 1 << 22  # texts looked at together; a longer text is a part of its own

ONES = np.array([i.bit_count() for i in range(256)], np.uint8)


class Bits:
    """A row of bits that tells how many of its first ``place`` bits are set."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bytes = np.append(np.packbits(bits), np.uint8(0))
        self.before = np.append(0, np.cumsum(ONES[self.bytes], dtype=np.int64))

    def rank(self, place: np.ndarray) -> np.ndarray:
        byte = place >> 3
        return self.before[byte] + ONES[self.bytes[byte] & (0xFF00 >> (place & 7) & 0xFF)]


class WaveletMatrix:
    """Ranks of classes 0 to 3: one row of bits for each of a class's two binary digits, the
    second one with the zeros of the first moved to the front."""

    def __init__(self, classes: np.ndarray) -> None:
        high = classes > 1
        self.high, self.zeros = Bits(high), int(len(high) - np.count_nonzero(high))
        self.low = Bits(np.concatenate([classes[~high], classes[high]]) & 1)

    def rank(self, kind: int, place: np.ndarray) -> np.ndarray:
        """How many of the first ``place`` bytes are of a class."""
        ones = self.high.rank(place)
        start, end = (self.zeros, self.zeros + ones) if kind > 1 else (0, place - ones)
        ones = self.low.rank(end) - self.low.rank(np.array(start))
        return ones if kind & 1 else end - start - ones


def classes_of(data: np.ndarray) -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[0x80:0xC0] = CONTINUATION
    table[0x0A] = LINE_FEED
    return table[data]


class Boundaries:
    """Boundaries between the units of several texts that follow each other in ``data``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str) -> None:
        self.matrix, self.unit = WaveletMatrix(classes_of(data)), unit
        self.starts, self.ends = offsets[:-1], offsets[1:]
        whole = self._count(self.ends) - self._count(self.starts)
        # A last line needs no line feed.
        open_end = (self.ends > self.starts) & (data[self.ends - 1] != 0x0A) if len(data) else np.zeros(len(self.ends), bool)
        self.units = whole + (open_end if unit == "lines" else 0)

    def _count(self, place: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(kind, place) for kind in UNITS[self.unit])

    def characters(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        continued = self.matrix.rank(CONTINUATION, end) - self.matrix.rank(CONTINUATION, start)
        return end - start - continued

    def place_after(self, k: np.ndarray) -> np.ndarray:
        """Where the first k units of every text end, by bisection on ranks."""
        # A character ends where the next one begins.
        wanted = self._count(self.starts) + k + (self.unit == "characters")
        low, high = self.starts.copy(), self.ends.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            reached = self._count(middle) >= wanted
            high = np.where(open_ & reached, middle, high)
            low = np.where(open_ & ~reached, middle + 1, low)
        if self.unit == "characters":
            return np.where((k < self.units) & (k > 0), low - 1, np.where(k > 0, self.ends, self.starts))
        return np.where(k > 0, low, self.starts)


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 that depend only on the seed and a document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(digest.substr(8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(
    docs: DataFrame, unit: str = "lines", seed: int = 7, rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and ``output`` of every document.

    ``rate`` per cent of all texts are rearranged. Of these, ``suffix_first`` per cent have the
    form ``spm`` (suffix, prefix, middle), the others ``psm``. All others are ``plain``: their
    output is the text, and their two lengths are NULL. So are empty texts and those that hold one
    of the ``marks``, which keeps every output reversible. Lengths count code points. A NULL text
    is empty; rows with the same or no doc_id are cut at the same draws.
    """

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, "right")) - 1)
                part, own = batch.slice(at, end - at), data[offsets[at] : offsets[end]]
                found = Boundaries(own, offsets[at : end + 1] - offsets[at], unit)
                picks = [part[c].to_numpy() % (found.units + 1) for c in ("h1", "h2")]
                first, second = (found.place_after(pick(*picks)) for pick in (np.minimum, np.maximum))
                prefix_chars, middle_chars = found.characters(found.starts, first), found.characters(first, second)
                texts = []
                for form, text, a, b, c, d in zip(part["form"].to_pylist(), part["text"], found.starts, first, second, found.ends):
                    pieces = [own[x:y].tobytes().decode() for x, y in ((a, b), (b, c), (c, d))]
                    p, m, s = (mark + piece for mark, piece in zip((marks[0], marks[2], marks[1]), pieces))
                    texts.append({"plain": text.as_py(), "psm": p + s + m, "spm": s + p + m}[form])
                plain = np.array(part["form"].to_pylist(), object) == "plain"
                yield pa.record_batch(
                    [part["doc_id"], pa.array(found.units, pa.int64()), part["form"], pa.array(prefix_chars, pa.int64(), mask=plain), pa.array(middle_chars, pa.int64(), mask=plain), pa.array(texts, pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )
                at = end

    text = text_of()
    h1, h2, h3, h4 = draws(seed, F.col("doc_id"))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(text, F.lit(mark))
    form = F.when((text == "") | marked | (h3 % 100 >= rate), "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), form.alias("form"), h1.alias("h1"), h2.alias("h2"))
    return drawn.mapInArrow(arranged, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made of."""
    prefix, suffix, middle = marks
    whole = F.col(output)

    def between(opening: str, closing: str) -> Column:
        rest = whole.substr(F.instr(whole, opening) + len(opening), F.length(whole))
        return rest.substr(F.lit(1), F.instr(rest, closing) - 1)

    last = whole.substr(F.instr(whole, middle) + len(middle), F.length(whole))
    return (
        F.when(F.col(form) == "psm", F.concat(between(prefix, suffix), last, between(suffix, middle)))
        .when(F.col(form) == "spm", F.concat(between(prefix, middle), last, between(suffix, prefix)))
        .otherwise(whole)
    )
