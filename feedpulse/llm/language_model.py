"""Word probabilities by a hierarchical Pitman-Yor model, for scoring documents.

The context of a word is the word before it. Each context has a restaurant whose customers are the
words seen after it. Customers at one table eat the same word, and every table sends one customer to
the parent restaurant, which all contexts share and which stands for words without context. A new
table there always brings a new word, so each word has one table there.

Seating is sampled by Gibbs sweeps: given the parent's state, the customers of each word in each
context are seated anew. Predictive probabilities are averaged over the last sweeps. A word that
was not seen in training has the probability of a new dish in the parent restaurant.

Words are dealt to buckets by ranges of their hashes, and restaurants to the bucket of their context.
Documents are packed in blocks, and each block sends its distinct pairs of context and word to their
buckets once. Pairs stay there. A sweep seats only pairs seen more than once, as others have one
table, and buckets tell each other just how many tables their words took. At the end they answer
each block with the counts and tables of its pairs, from which it scores its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.hashing import utf8, word_bounds, word_hashes
from feedpulse.llm.text import text_of
from feedpulse.operators.influence import fixed_partitions

END = np.uint64(1)  # hash of the token after a last word, which is also the context of a first word
BUCKET_BYTES = 16_000_000  # of text per bucket
BLOCK_DOCS, BLOCK_BYTES = 10_000, 16_000_000  # documents and text packed at once
BURN_IN, SAMPLES = 2, 3
STRENGTH = 1.0
KINDS = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _small(x: np.ndarray) -> bytes:
    """The numbers compressed, all their first bytes before all second ones and so on.

    Hashes are kept as steps from one to the next: they are mostly in order, and steps are shorter."""
    x = np.diff(x, prepend=np.uint64(0)) if x.dtype == np.uint64 else x
    data = np.ascontiguousarray(x).reshape(-1, 1).view(np.uint8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _numbers(data: bytes | None, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little") if data else 0
    if not size:
        return np.zeros(0, kind)
    by_byte = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    x = np.ascontiguousarray(by_byte.T).view(kind)[:, 0]
    return np.cumsum(x, dtype=np.uint64) if kind is np.uint64 else x


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [f.strip().split(" ") for f in schema.split(",")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    values = [[_small(x) if isinstance(x, np.ndarray) else x for x in column] for column in columns]
    return pa.table([pa.array(c, KINDS[kind]) for c, (_, kind) in zip(values, fields)], [name for name, _ in fields])


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [_numbers(x, kind) for x in column.to_pylist()]


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of documents of bounded number and, but for single long ones, bounded size."""
    for batch in batches:
        _, offsets = utf8(batch["text"])
        full = np.diff(offsets[1:] // BLOCK_BYTES, prepend=0) > 0
        cuts = np.flatnonzero(full | (np.arange(len(batch)) % BLOCK_DOCS == 0))
        for a, b in zip(cuts, np.append(cuts[1:], len(batch))):
            yield batch.slice(a, b - a)


BLOCKS = "block long, docs binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block of documents, which it holds compressed."""
    for number, part in enumerate(_blocks(batches)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(part)
        yield from _rows(BLOCKS, [(TaskContext.get().partitionId() << 32 | number, sink.getvalue().to_pybytes())]).to_batches()


def _unpacked(docs: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(docs.as_buffer()).read_next_batch()


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word and place of the document of every token, an end mark after each text."""
    data, offsets = utf8(texts)
    starts, ends = word_bounds(data, offsets)
    hashes = np.maximum(word_hashes(data, starts, ends, ignore_case=True), np.uint64(2))
    first = np.searchsorted(starts, offsets)
    places = np.arange(len(texts))
    return np.insert(hashes, first[1:], END), np.insert(np.repeat(places, np.diff(first)), first[1:], places)


class Pairs:
    """The distinct words of some texts in order, the distinct pairs of a context and the word after it
    as places among these words, and pair and document of every token."""

    def __init__(self, texts: pa.Array) -> None:
        tokens, self.doc = _tokens(texts)
        self.words, word = np.unique(tokens, return_inverse=True)
        context = np.append(0, word[:-1])  # the end mark is the first of the words
        pairs, self.of_token = np.unique(context * len(self.words) + word, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(self.words))


def _by_bucket(words: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """Each bucket that has some of the words, which are in order, and where these begin and end."""
    bucket = words // np.uint64((2**64 - 1) // buckets)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip(np.append(0, cuts), np.append(cuts, len(words))):
        if b > a:
            yield int(bucket[a]), a, b


ASKED = "bucket int, block long, contexts binary, sizes binary, words binary, places binary, counts binary"


def _asked(blocks: DataFrame, buckets: int) -> DataFrame:
    """Each block's pairs by the bucket of their context, with how often training documents have them."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, block in enumerate(batch["block"].to_pylist()):
                docs = _unpacked(batch["docs"][k])
                pairs, trains = Pairs(docs["text"]), ~docs["held_out"].to_numpy(zero_copy_only=False)
                counts = np.bincount(pairs.of_token, trains[pairs.doc]).astype(np.uint32)
                sizes = np.bincount(pairs.context, minlength=len(pairs.words)).astype(np.uint32)
                ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
                rows = []
                for bucket, a, b in _by_bucket(pairs.words, buckets):
                    own = slice(ends[a], ends[b])
                    words, places = np.unique(pairs.word[own], return_inverse=True)
                    rows.append((bucket, block, pairs.words[a:b], sizes[a:b], pairs.words[words], places.astype(np.uint32), counts[own]))
                yield from _rows(ASKED, rows).to_batches()

    return blocks.mapInArrow(asked, ASKED)


class Restaurants:
    """The restaurants of a bucket's contexts, from what all blocks sent.

    ``contexts`` are in order; ``context``, ``word`` and ``count`` are those of each distinct pair, in
    order of both. ``of_context`` and ``of_pair`` lead from what was sent, end to end, to these.
    """

    def __init__(self, asked: pa.Table) -> None:
        self.contexts, self.of_context = np.unique(_joined(_arrays(asked["contexts"], np.uint64), np.uint64), return_inverse=True)
        context = np.repeat(self.of_context, _joined(_arrays(asked["sizes"], np.uint32), np.uint32))
        word = _joined([x[at] for x, at in zip(_arrays(asked["words"], np.uint64), _arrays(asked["places"], np.uint32))], np.uint64)
        count = _joined(_arrays(asked["counts"], np.uint32), np.int64)
        order = np.lexsort((word, context))
        context, word = context[order], word[order]
        new = np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1]))
        self.of_pair = np.empty(len(order), np.int64)
        self.of_pair[order] = np.cumsum(new) - 1
        self.context, self.word, self.count = context[new], word[new], np.add.reduceat(count[order], np.flatnonzero(new))

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, len(self.contexts)).astype(np.int64)


# What buckets send each other. REPEATED: a bucket's pairs seen more than once. TABLES: how many tables
# words took in the sender's restaurants. ALL_TABLES: the same in all restaurants, for the bucket of the
# words. ANSWER: the same for those who sent TABLES; FIRST_ANSWER: with one table per pair. EXTRA: tables
# but one of the bucket's repeated pairs.
REPEATED, TABLES, ALL_TABLES, ANSWER, EXTRA, FIRST_ANSWER = range(6)
MAIL = "bucket int, kind int, sender int, sweep int, words binary, counts binary, sizes binary, sums binary"


def _opened(asked: DataFrame, buckets: int) -> DataFrame:
    """Restaurants with one table per pair."""

    def opened(key: tuple, table: pa.Table) -> pa.Table:
        here, r = key[0].as_py(), Restaurants(table)
        seen, again = r.count > 0, r.count > 1
        words, at = np.unique(r.word[seen], return_inverse=True)
        tables, wanted = np.bincount(at, minlength=len(words)), np.isin(words, r.word[again])
        sizes, met = r.per_context(again), r.per_context(seen)
        sums = np.array([r.count.sum(), seen.sum(), (r.count == 1).sum(), (r.count == 2).sum()], np.int64)
        rows = [(here, REPEATED, here, -1, r.word[again], r.count[again], np.stack([sizes, met])[:, sizes > 0], sums)]
        rows += [(bucket, TABLES, here, -1, words[a:b], tables[a:b], wanted[a:b], None) for bucket, a, b in _by_bucket(words, buckets)]
        return _rows(MAIL, rows)

    return asked.groupBy("bucket").applyInArrow(opened, MAIL)


def _answered(words: DataFrame, mail: DataFrame | None = None) -> DataFrame:
    """Add up the tables of each word, and tell those who sent some of them.

    ``words`` are the first messages. Later ones, in ``mail``, hold just the new tables of the words
    that the sender asked about in its first one.
    """

    def answered(here: int, words: pa.Table, tables: list[np.ndarray], sweep: int) -> pa.Table:
        wanted, sent = _arrays(words["sizes"], bool), _arrays(words["words"], np.uint64)
        if sweep >= 0:
            sent = [x[own] for x, own in zip(sent, wanted)]
        distinct, at = np.unique(_joined(sent, np.uint64), return_inverse=True)
        total = np.bincount(at, _joined(tables, np.int64)).astype(np.int64)
        sums = np.array([len(distinct), total.sum(), (total == 1).sum(), (total == 2).sum()], np.int64)
        rows = [(here, ALL_TABLES, here, sweep, distinct, total, None, sums)]
        for sender, part, own in zip(words["sender"].to_pylist(), np.split(total[at], np.cumsum([len(x) for x in sent])[:-1]), wanted):
            rows.append((sender, ANSWER, here, sweep, None, part if sweep >= 0 else part[own], None, None))
        return _rows(MAIL, rows)

    def first(key: tuple, words: pa.Table) -> pa.Table:
        return answered(key[0].as_py(), words, _arrays(words["counts"], np.int64), -1)

    def later(key: tuple, words: pa.Table, mail: pa.Table) -> pa.Table:
        if not len(mail):
            return _rows(MAIL, [])
        tables = dict(zip(mail["sender"].to_pylist(), _arrays(mail["counts"], np.int64)))
        none = np.zeros(0, np.int64)
        return answered(key[0].as_py(), words, [tables.get(sender, none) for sender in words["sender"].to_pylist()], mail["sweep"][0].as_py())

    if mail is None:
        return words.groupBy("bucket").applyInArrow(first, MAIL)
    return words.groupBy("bucket").cogroup(mail.where(F.col("kind") == TABLES).groupBy("bucket")).applyInArrow(later, MAIL)


def _sums(mail: DataFrame) -> list[int]:
    """The sums of all buckets; one row of four numbers from each reaches the driver."""
    found = [_numbers(bytes(r["sums"]), np.int64) for r in mail.where("sums IS NOT NULL").select("sums").collect()]
    return np.sum([np.zeros(4, np.int64), *found], axis=0).tolist()


def seat(counts: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by ``counts`` customers who come one after the other.

    ``pull`` is the weight of a new table. Frequent words are seated in groups that grow with
    those already there, so the number of steps grows with the logarithm of the count.
    """
    tables, seated = np.ones(len(counts), np.int64), np.ones(len(counts), np.int64)
    open_ = np.flatnonzero(counts > 1)
    while len(open_):
        group = np.minimum(counts[open_] - seated[open_], np.maximum(1, seated[open_] // 8))
        chance = pull[open_] / (seated[open_] - discount * tables[open_] + pull[open_])
        tables[open_] += random.binomial(group, chance)
        seated[open_] += group
        open_ = open_[seated[open_] < counts[open_]]
    return tables


def _discount(once: int, twice: int) -> float:
    """The usual estimate of a discount from how many counts are one and two."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def _parent(tables: np.ndarray, totals: dict) -> np.ndarray:
    """Probability in the parent restaurant of words with some number of tables below it; a word with none is new."""
    d = totals["parent_discount"]
    return np.where(tables > 0, tables - d, STRENGTH + d * totals["words"]) / (STRENGTH + totals["tables"])


def _swept(repeated: DataFrame, mail: DataFrame, totals: dict, sweep: int, buckets: int) -> DataFrame:
    """Seat the customers of all repeated pairs anew."""

    def swept(key: tuple, pairs: pa.Table, mail: pa.Table) -> pa.Table:
        here, word, count = key[0].as_py(), *(_arrays(pairs[name], kind)[0] for name, kind in (("words", np.uint64), ("counts", np.int64)))
        sizes, met = _arrays(pairs["sizes"], np.int64)[0].reshape(2, -1)
        context = np.repeat(np.arange(len(sizes)), sizes)
        words, at = np.unique(word, return_inverse=True)
        # Buckets are ranges of words, so answers in order of their senders are in order of the words.
        tables, extra = np.zeros(len(words), np.int64), np.zeros(len(word), np.int64)
        mail = mail.sort_by("sender")
        kinds, values = np.array(mail["kind"].to_pylist()), _arrays(mail["counts"], np.int64)
        for kind in (FIRST_ANSWER, ANSWER, EXTRA):
            found = [values[k] for k in np.flatnonzero(kinds == kind)]
            if found and kind == EXTRA:
                extra = found[0]
            elif found:
                tables = tables + np.concatenate(found)
        seats = met + np.bincount(context, extra, len(met))
        pull = (STRENGTH + totals["discount"] * seats[context]) * _parent(tables, totals)[at]
        extra = seat(count, pull, totals["discount"], np.random.default_rng([here, sweep])) - 1
        sent = np.bincount(at, extra, len(words)).astype(np.int64)
        rows = [(here, EXTRA, here, sweep, None, extra, None, None)]
        rows += [(bucket, TABLES, here, sweep, None, sent[a:b], None, None) for bucket, a, b in _by_bucket(words, buckets)]
        return _rows(MAIL, rows)

    return repeated.groupBy("bucket").cogroup(mail.groupBy("bucket")).applyInArrow(swept, MAIL)


REPLIES = "block long, bucket int, contexts binary, pairs binary"


def _replies(asked: DataFrame, mail: DataFrame) -> DataFrame:
    """Answer each block: customers of its contexts, then for each sample tables of them and tables of
    the same words in all restaurants; customers of its pairs, then for each sample their tables."""

    def replied(key: tuple, asked: pa.Table, mail: pa.Table) -> pa.Table:
        if not len(asked):
            return _rows(REPLIES, [])
        r = Restaurants(asked)
        again = np.flatnonzero(r.count > 1)
        of_sweep = {}
        for kind, sweep, words, counts in zip(mail["kind"].to_pylist(), mail["sweep"].to_pylist(), _arrays(mail["words"], np.uint64), _arrays(mail["counts"], np.int64)):
            of_sweep[kind, sweep] = words, counts

        def in_all(sweep: int) -> np.ndarray:
            words, counts = of_sweep.get((ALL_TABLES, sweep), (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            tables = np.zeros(len(r.contexts), np.int64)
            tables[np.searchsorted(r.contexts, words)] = counts
            return tables

        contexts, pairs = [r.per_context(r.count)], [r.count]
        for sweep in range(BURN_IN, BURN_IN + SAMPLES):
            tables = np.minimum(r.count, 1)
            if len(again):
                tables[again] += of_sweep[EXTRA, sweep][1]
            contexts += [r.per_context(tables), in_all(-1) + in_all(sweep)]
            pairs.append(tables)
        contexts, pairs = np.stack(contexts), np.stack(pairs).astype(np.uint32)
        rows, c, p = [], 0, 0
        for block, own, sent in zip(asked["block"].to_pylist(), _arrays(asked["contexts"], np.uint64), _arrays(asked["counts"], np.uint32)):
            rows.append((block, key[0].as_py(), contexts[:, r.of_context[c : c + len(own)]], pairs[:, r.of_pair[p : p + len(sent)]]))
            c, p = c + len(own), p + len(sent)
        return _rows(REPLIES, rows)

    return asked.groupBy("bucket").cogroup(mail.groupBy("bucket")).applyInArrow(replied, REPLIES)


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _scored(blocks: DataFrame, replies: DataFrame, samples: list[dict]) -> DataFrame:
    """Score the documents of each block from the answers of all buckets."""

    def scored(docs: pa.Table, replies: pa.Table) -> pa.Table:
        block, replies = _unpacked(docs["docs"][0]), replies.sort_by("bucket")
        pairs = Pairs(block["text"])
        customers, *tables = np.concatenate([x.reshape(1 + 2 * SAMPLES, -1) for x in _arrays(replies["contexts"], np.int64)], axis=1)
        count, *own = np.concatenate([x.reshape(1 + SAMPLES, -1) for x in _arrays(replies["pairs"], np.uint32)], axis=1)
        chance = np.zeros(len(count))
        for s, here, seats, everywhere in zip(samples, own, tables[::2], tables[1::2]):
            above = (STRENGTH + s["discount"] * seats)[pairs.context] * _parent(everywhere, s)[pairs.word]
            chance += (count - s["discount"] * here + above) / (STRENGTH + customers)[pairs.context]
        base = np.log10((customers + 0.5) / (samples[0]["tokens"] + 0.5 * (samples[0]["words"] + 1)))
        of_pair = (np.ones(len(count)), customers[pairs.word] > 0, base[pairs.word], np.log10(chance / SAMPLES))
        n, known, base, score = (np.bincount(pairs.doc, x[pairs.of_token]) for x in of_pair)
        columns = [block["doc_id"], block["held_out"], n.astype(np.int64), known.astype(np.int64), base, score]
        return pa.table([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], [f.strip().split(" ")[0] for f in SCORES.split(",")])

    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(scored, SCORES)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    The model learns from the rows where ``held_out`` is not true. Tokens are the text's words,
    without regard to the case of A-Z, and an end mark, which is all that an empty or NULL text
    has. ``base_score`` is the same logarithm under smoothed word frequencies, for comparison.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES + 1)
    with fixed_partitions(docs.sparkSession):
        by_bucket = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket"
        blocks = rows.mapInArrow(_packed, BLOCKS).checkpoint()
        asked = _asked(blocks, buckets).repartition(*by_bucket).checkpoint()
        opened = _opened(asked, buckets).repartition(*by_bucket).checkpoint()
        repeated, words = (opened.where(F.col("kind") == kind) for kind in (REPEATED, TABLES))
        first = _answered(words).checkpoint()
        tokens, _, once, twice = _sums(repeated)
        distinct, tables, parent_once, parent_twice = _sums(first)
        totals = {"tokens": tokens, "words": distinct, "tables": tables, "discount": _discount(once, twice), "parent_discount": _discount(parent_once, parent_twice)}
        of_first = first.where(F.col("kind") == ANSWER).withColumn("kind", F.lit(FIRST_ANSWER))
        mail, samples, kept = of_first, [], first.where(F.col("kind") == ALL_TABLES)
        for sweep in range(BURN_IN + SAMPLES):
            swept = _swept(repeated, mail, totals, sweep, buckets).checkpoint()
            answers = _answered(words, swept).checkpoint()
            totals = totals | {"tables": tables + _sums(answers)[1]}
            extra = swept.where(F.col("kind") == EXTRA)
            mail = of_first.union(answers.where(F.col("kind") == ANSWER)).union(extra)
            if sweep >= BURN_IN:
                samples.append(totals)
                kept = kept.union(answers.where(F.col("kind") == ALL_TABLES)).union(extra)
    scores = _scored(blocks, _replies(asked, kept), samples)
    train_tokens = F.lit(tokens).cast("long").alias("train_tokens")
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score")
