"""Packing documents into training sequences of several permitted lengths.

Documents are measured in words plus one end mark. Those longer than the longest sequence
are cut into pieces; every piece is then placed, longest first, into the open sequence that
it fills best. If none has room, a new one is opened with the length that costs least per
word it can be expected to hold, and in the end each sequence shrinks to the shortest
permitted length that holds its contents.

Documents are dealt at random into groups of about ``group_words`` words that are packed
apart from each other, so a task's memory doesn't grow with the corpus; what this wastes is
at most a few part-filled sequences in each group.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text import n_words, text_of

LENGTHS = (512, 1024, 2048, 4096, 8192)
GROUP_WORDS = 1_000_000
WORD = re.compile(r"[^ \t-\r]+")


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part for each sequence, one
    that is linear in its length and one for attention, which grows with its square."""
    return 64 + length + length * length / 65_536


def best_fit(sizes: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, int, int]]:
    """For each size, in descending order: (sequence, start within it, its final length)."""
    rooms: list[tuple[int, int]] = []  # (room left, sequence), ascending
    used: list[int] = []
    placed: list[tuple[int, int]] = []
    left = sum(sizes)
    for size in sizes:
        k = bisect_left(rooms, (size, -1))
        if k < len(rooms):
            room, sequence = rooms.pop(k)
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: (cost(n) / min(n, left), n))
            sequence = len(used)
            used.append(0)
        placed.append((sequence, used[sequence]))
        used[sequence] += size
        left -= size
        if room > size:
            insort(rooms, (room - size, sequence))
    final = [min(n for n in lengths if n >= u) for u in used]
    return [(sequence, start, final[sequence]) for sequence, start in placed]


def _pieces(text: str, size: int, longest: int) -> list[tuple[int, int, str]]:
    """(first word, words, text) of each part of a text; the last one leaves room for the end mark."""
    if size < longest:
        return [(0, size, text)]
    starts = [m.start() for m in WORD.finditer(text)]
    cuts = list(range(0, size + 1, longest))
    ends = [*cuts[1:], size]
    at = [0, *(starts[c] if c < size else len(text) for c in cuts[1:]), len(text)]
    return [(a, b - a, text[at[k] : at[k + 1]]) for k, (a, b) in enumerate(zip(cuts, ends))]


def pack(docs: DataFrame, lengths: Sequence[int] = LENGTHS, group_words: int = GROUP_WORDS) -> DataFrame:
    """One row per piece: sequence_id, length, start, doc_id, piece, first_word, n_words, text.

    ``start`` and ``length`` count words and end marks; the last piece of a document takes
    one place more than its words, for the end mark. Every document appears, also one with
    a NULL or empty text, which takes just its end mark.
    """
    sized = docs.select("doc_id", text_of().alias("text")).withColumn("size", n_words(F.col("text")))
    total = sized.agg(F.sum(F.col("size") + 1)).first()[0] or 0
    groups = total // group_words + 1
    longest = max(lengths)

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "text"], ascending=[False, True, True])
        pieces = []
        for doc_id, text, size in zip(rows["doc_id"], rows["text"], rows["size"]):
            parts = _pieces(text, size, longest)
            for k, (first, n, part) in enumerate(parts):
                pieces.append((n + (k == len(parts) - 1), doc_id, k, first, n, part))
        pieces.sort(key=lambda p: -p[0])
        placed = best_fit([p[0] for p in pieces], lengths)
        out = pd.DataFrame(
            [(key[0] << 32 | s, length, start, *p[1:]) for (s, start, length), p in zip(placed, pieces)],
            columns=["sequence_id", "length", "start", "doc_id", "piece", "first_word", "n_words", "text"],
        )
        out["doc_id"] = out["doc_id"].astype("Int64")
        return out

    # The number of a row in its file spreads rows that are the same in all else.
    return (
        sized.withColumn("_group", F.pmod(F.xxhash64("doc_id", "text", F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(
            pack_group,
            "sequence_id long, length int, start int, doc_id long, piece int, first_word long, n_words long, text string",
        )
    )
