"""Which tokens of two tokenizers cover the same text, and how often each pair does.

Both tokenizers cut the same bytes into intervals. All intervals of both are sorted by start, and
the running maximum of their ends tells where a new group begins: at a start that no earlier
interval reaches over. Within a group, every start adds one overlap, between the latest tokens of
both sides.

Tokens are written once to the shared folder, so a text is encoded only once. How often a pair of
ids overlaps is counted over the corpus. Pairs that hold more than one of ``FREQUENT`` overlaps
number at most ``FREQUENT``: they go to every task. All others are joined.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.chat import PATTERN
from feedpulse.llm.text import text_of
from feedpulse.sources.report_table import scratch_dir

PART_CHARS = 1 << 18  # characters encoded together; a longer text is a part of its own
PART_BYTES = 1 << 18  # of ids looked at together
FREQUENT = 1 << 21


class ByteLevelCoder:
    """A byte-level BPE vocabulary of the tokenizers library, from the text of its JSON file."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        # Bytes that print stand for themselves, all others for the characters from U+0100 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in printed}
        letters |= {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printed)))}
        special = {token["content"] for token in model["added_tokens"]}
        vocabulary = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        # Merges apply in the order of their results' ids, or else ids can't serve as ranks.
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        made = [model["model"]["vocab"]["".join(m)] for m in merges]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids don't follow its merges")
        if not {bytes([b]) for b in range(256)} <= vocabulary.keys():
            raise ValueError("the vocabulary can't spell every byte")
        self.coder = tiktoken.Encoding("aligned", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.coder.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceCoder:
    """A sentencepiece vocabulary, from the bytes of its model file."""

    def __init__(self, model: bytes) -> None:
        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.coder.get_piece_size())
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.coder.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.coder.id_to_piece, ids))
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.coder.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def coders(byte_level: str, pieces: bytes) -> tuple[ByteLevelCoder, PieceCoder]:
    """Both coders; a Python worker builds them once for all its tasks."""
    return ByteLevelCoder(byte_level), PieceCoder(pieces)


def groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens of each side in every group, and the places of the tokens of every overlap.

    The sizes are those of consecutive tokens in bytes, with the same sum on both sides.
    """
    starts = np.concatenate([np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes])
    from_b = np.repeat([0, 1], [len(a_sizes), len(b_sizes)])
    order = np.argsort(starts, kind="stable")  # tokens of a before those of b with the same start
    ends = np.maximum.accumulate((starts + np.concatenate([a_sizes, b_sizes]))[order])
    starts, from_b = starts[order], from_b[order]
    first = np.flatnonzero(np.append(True, starts[1:] >= ends[:-1])[: len(starts)])
    n_b = np.add.reduceat(from_b, first) if len(first) else first
    n_all = np.diff(first, append=len(starts))
    latest = np.flatnonzero(np.append(starts[1:] != starts[:-1], True)[: len(starts)])
    so_far = np.cumsum(from_b)
    return n_all - n_b, n_b, (latest - so_far[latest]), so_far[latest] - 1


def _width(vocabulary: list | np.ndarray) -> type[np.unsignedinteger]:
    """The numbers that ids are stored as."""
    return np.uint16 if len(vocabulary) <= 1 << 16 else np.uint32


def _parts(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` in sum, or of a single row."""
    at = 0
    ends = np.cumsum(sizes)
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, end
        at = end


def tokenise(docs: DataFrame, files: Broadcast) -> DataFrame:
    """``row``, doc_id and the token ids ``a`` and ``b`` of every text with a blank before it, each as
    the bytes of an array of ``_width``.

    ``files`` holds what ``coders`` takes. A text that is NULL or empty, or that the
    pieces of ``b`` don't spell byte for byte, has no tokens; ``a`` can spell any text.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_coder, b_coder = coders(*files.value)
        for batch in batches:
            for start, end in _parts(batch["size"].to_numpy(), PART_CHARS):
                part = batch.slice(start, end - start)
                texts = part["text"].to_pylist()
                a, b = a_coder.encode(texts), b_coder.encode(texts)
                for k, text in enumerate(texts):
                    if not text or b"".join(map(b_coder.tokens.__getitem__, b[k].tolist())) != (" " + text).encode():
                        a[k] = b[k] = a[k][:0]
                columns = [
                    pa.array([i.astype(_width(coder.tokens)).tobytes() for i in ids], pa.binary()) for coder, ids in ((a_coder, a), (b_coder, b))
                ]
                yield pa.record_batch([part["row"], part["doc_id"], *columns], ["row", "doc_id", "a", "b"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), F.length(text_of()).alias("size"))
    return texts.mapInArrow(encoded, "row long, doc_id long, a binary, b binary")


def _aligned(batches: Iterator[pa.RecordBatch], a_sizes: np.ndarray, b_sizes: np.ndarray) -> Iterator[tuple]:
    """Parts of batches of tokenised texts, with their ids a and b, where each text's ids end, and what
    ``groups`` tells.

    The arguments hold the size in bytes of every token of both vocabularies."""
    for batch in batches:
        for start, end in _parts(pc.binary_length(batch["a"]).to_numpy(), PART_BYTES):
            part, ids, ends = batch.slice(start, end - start), [], []
            for side, sizes in (("a", a_sizes), ("b", b_sizes)):
                ids.append(np.frombuffer(b"".join(part[side].to_pylist()), _width(sizes)))
                ends.append(np.append(0, np.cumsum(pc.binary_length(part[side]).to_numpy() // ids[-1].itemsize)))
            yield part, *ids, ends, groups(a_sizes[ids[0]], b_sizes[ids[1]])


def pair_counts(tokens: DataFrame, sizes: Broadcast) -> DataFrame:
    """pair, n and best: how many overlaps each pair of ids has, and whether its b has none more
    often with another a. A pair is a * 2**32 + b."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, a, b, _, (_, _, x, y) in _aligned(batches, *sizes.value):
            pairs, n = np.unique(a[x].astype(np.int64) << 32 | b[y].astype(np.int64), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    counts = tokens.select("a", "b").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    b = (F.col("pair") % 2**32).alias("b")
    most = counts.groupBy(b).agg(F.max("n").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint()


def _digest(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, names: np.ndarray) -> str:
    """SHA-256 of the groups written as ``a1,a2|b1;a3|b2,b3``.

    ``names`` has a row for each sign that may follow an id: comma, bar, semicolon."""
    before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    ids, sign = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + np.repeat(before_b, n_a)] = a
    ids[np.arange(len(b)) + np.repeat(before_a + n_a, n_b)] = b
    sign[before_a + before_b + n_a - 1] = 1
    sign[before_a + before_b + n_a + n_b - 1] = 2
    return sha256(b"".join(names[sign, ids].tolist())[:-1]).hexdigest()


def align(docs: DataFrame, byte_level_file: str, piece_file: str, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of both tokenizers match in every document.

    The files are a byte-level BPE vocabulary (JSON) and a sentencepiece model that the calling
    process can read; tasks get their contents. Returns
    doc_id, n_a and n_b (tokens), n_groups, n_links (overlaps), n_best (overlaps whose pair is the
    most frequent one of its b over the corpus, ties included), count_sum (the overlaps' corpus-wide
    counts in sum) and groups_sha256, a digest of the groups, or '' without tokens.
    """
    spark = docs.sparkSession
    with open(byte_level_file, encoding="utf-8") as a_file, open(piece_file, "rb") as b_file:
        definitions = a_file.read(), b_file.read()
    vocabularies = [coder.tokens for coder in coders(*definitions)]
    sizes = spark.sparkContext.broadcast([np.array([len(token) for token in tokens]) for tokens in vocabularies])
    folder = scratch_dir(spark, "tokens")
    tokenise(docs, spark.sparkContext.broadcast(definitions)).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    counts = pair_counts(tokens, sizes)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = F.col("n") * frequent > total
    held = counts.where(often).sort("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(held[c].to_numpy() for c in ("pair", "n", "best")))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(map(len, sizes.value))
        names = np.array([[f"{i}{sign}".encode() for i in range(most)] for sign in ",|;"], object)
        pairs, times, best = known.value
        for part, a, b, (a_ends, b_ends), (n_a, n_b, x, y) in _aligned(batches, *sizes.value):
            code = a[x].astype(np.int64) << 32 | b[y].astype(np.int64)
            distinct, which = np.unique(code, return_inverse=True)
            place = np.minimum(np.searchsorted(pairs, distinct), max(len(pairs) - 1, 0))
            here = pairs[place] == distinct if len(pairs) else np.zeros(len(distinct), bool)
            count, top = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
            count[here], top[here] = times[place[here]], best[place[here]]
            count, top, other = count[which], top[which], ~here[which]
            link_at, group_at = np.searchsorted(x, a_ends), np.searchsorted(np.cumsum(n_a), a_ends, "right")
            sums, tops = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(top))
            digests = [
                _digest(a[a0:a1], b[b0:b1], n_a[g0:g1], n_b[g0:g1], names) if a1 > a0 else ""
                for a0, a1, b0, b1, g0, g1 in zip(a_ends, a_ends[1:], b_ends, b_ends[1:], group_at, group_at[1:])
            ]
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(other))[link_at], pa.int32()), pa.array(code[other]))
            numbers = (np.diff(c) for c in (a_ends, b_ends, group_at, link_at, tops[link_at], sums[link_at]))
            yield pa.record_batch([part["row"], part["doc_id"], *map(pa.array, numbers), pa.array(digests, pa.string()), rest], list(names_out))

    names_out = ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rest")
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, rest array<long>"
    found = tokens.mapInArrow(matched, schema).checkpoint()
    rest = found.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
    more = rest.join(counts.where(~often), "pair").groupBy("row").agg(
        F.sum(F.col("n") * F.col("times")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best")
    )
    none = F.lit(0).cast("long")
    return found.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", none)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", none)).alias("count_sum"),
        "groups_sha256",
    )
