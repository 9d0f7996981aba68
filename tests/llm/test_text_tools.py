"""Exact copies, fill-in-the-middle texts and aligned tokens against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from feedpulse.llm import alignment, exact_copies, fill_in_middle, language_model

TEXTS = ["a b\nc", "a b\nc", "", None, "\n\n", "é漢字\nlast", "one line", "x <M> y\nz", "long line of words\n" * 3000, "ab" * 30000, " \t\n ", "a b\nc"]
SCHEMA = "doc_id long, text string, key string, n long"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", None) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (1, "a b\nc", "y", 1), (None, "no id", None, 2), (None, "no id", None, 2)], SCHEMA).repartition(3).checkpoint()


@pytest.mark.parametrize("key", [None, "CAST(length(text) AS LONG)", "0L"])
def test_copies_are_equal_texts_even_if_all_keys_collide(docs, key):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row["text"] or ""].append(row["doc_id"])
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept = ids.index(keep)
        expected.update((i, keep, len(ids), k == kept, sha256(text.encode()).hexdigest()) for k, i in enumerate(ids))
    assert Counter(map(tuple, exact_copies.copies(docs, key and F.expr(key)).collect())) == expected


def test_one_document_of_each_text_stays(docs):
    left = exact_copies.without_copies(docs)
    assert left.columns == docs.columns
    assert {r["text"]: r["doc_id"] for r in left.collect() if r["text"] in ("a b\nc", "no id")} == {"a b\nc": 11, "no id": None}
    assert left.count() == len({t or "" for t in TEXTS}) + 1
    assert exact_copies.copies(docs.limit(0)).count() == exact_copies.without_copies(docs.limit(0)).count() == 0


def test_directory_doubles_until_buckets_fit():
    entries = np.array([5, 0, 1, 1, 9, 9, 2, 1])
    assert exact_copies.directory(entries, 100).tolist() == [0] * 8
    assert exact_copies.directory(entries, 10).tolist() == [0, 0, 0, 0, 4, 5, 6, 6]


@pytest.mark.parametrize("unit, pattern", [("lines", r"[^\n]*\n|[^\n]+"), ("characters", r"(?s).")])
def test_middle_is_cut_at_units_and_texts_come_back(spark, docs, unit, pattern):
    more = spark.createDataFrame([(100 + k, "aé漢\n" * (k % 9) + "x" * (k % 2)) for k in range(200)], "doc_id long, text string")
    table = docs.unionByName(more, allowMissingColumns=True)
    rows = fill_in_middle.rearrange(table, unit).withColumn("restored", fill_in_middle.restored())
    assert Counter((r["doc_id"], r["text"] or "") for r in table.collect()) == Counter((r["doc_id"], r["restored"]) for r in rows.collect())
    for row in rows.collect():
        parts = re.findall(pattern, row["restored"])
        assert row["n"] == len(parts)
        if not row["restored"] or "<M>" in row["restored"]:
            assert (row["form"], row["prefix_chars"], row["middle_chars"]) == ("plain", None, None)
            continue
        digest = sha256(f"7:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        first, second = sorted(int(digest[k : k + 8], 16) % (len(parts) + 1) for k in (0, 8))
        prefix, middle, suffix = "".join(parts[:first]), "".join(parts[first:second]), "".join(parts[second:])
        assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle))
        assert row["output"] == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[row["form"]]


def test_rate_and_empty_tables(docs):
    assert {r["form"] for r in fill_in_middle.rearrange(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0


def _links(a_sizes, b_sizes):
    """Overlapping pairs of places, and the places in each group, by walking both sides at once."""
    links, groups, a_ends, b_ends = [], [], np.cumsum(a_sizes).tolist(), np.cumsum(b_sizes).tolist()
    i, j, new = 0, 0, True
    while i < len(a_ends):
        if new:
            groups.append(([i], [j]))
        links.append((i, j))
        end_a, end_b = a_ends[i], b_ends[j]
        new = end_a == end_b
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        if end_a < end_b:
            groups[-1][0].append(i)
        elif end_b < end_a:
            groups[-1][1].append(j)
    return links, groups


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20])
def test_tokens_align_as_by_hand(spark, docs, frequent):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(files[0], encoding="utf-8") as a_file, open(files[1], "rb") as b_file:
        a_tokens, b_tokens = (coder.tokens for coder in alignment.coders(a_file.read(), b_file.read()))
    a_coder, b_coder = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_coder.encode_special_tokens = True
    # Made-up texts: one spells a special token, one holds the sign that stands for a blank in pieces.
    more = spark.createDataFrame([(200, "so <|endoftext|> </s> 1234"), (201, "not▁aligned")], "doc_id long, text string")
    table = docs.unionByName(more, allowMissingColumns=True)
    found, counts = [], Counter()
    for row in table.collect():
        a = b = ()
        if row["text"] and "▁" not in row["text"]:
            a, b = a_coder.encode(" " + row["text"], add_special_tokens=False).ids, b_coder.encode(row["text"])
        links, groups = _links([len(a_tokens[i]) for i in a], [len(b_tokens[i]) for i in b])
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        text = ";".join(",".join(str(a[i]) for i in x) + "|" + ",".join(str(b[j]) for j in y) for x, y in groups)
        found.append((row["doc_id"], len(a), len(b), len(groups), pairs, sha256(text.encode()).hexdigest() if text else ""))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter((*f[:4], len(f[4]), sum(counts[p] == most[p[1]] for p in f[4]), sum(counts[p] for p in f[4]), f[5]) for f in found)
    assert Counter(map(tuple, alignment.align(table, *files, frequent=frequent).collect())) == expected
    assert alignment.align(docs.limit(0), *files).count() == 0


def test_hashes_in_order_take_less_than_eight_bytes():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64))
    kept = language_model._small(hashes)
    assert len(kept) < 7.5 * len(hashes)
    for x in (hashes, hashes[::-1], hashes[:0]):
        assert np.array_equal(language_model._numbers(language_model._small(x), np.uint64), x)
