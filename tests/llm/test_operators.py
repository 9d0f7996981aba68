"""Every operator against a plain count over small tables made up here, odd rows included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import chat, language_model, licenses, mixing, near_duplicates, nearest, packing, personal_data, quality, repeated_text
from feedpulse.llm.text import n_words, text_of

SCHEMA = "doc_id long, text string, source string, n_words string, taken string"
WORDS = [f"w{k}" for k in range(400)]


def _prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _prose(1, 300)
    texts = [base, base, base.replace("w7 ", "w8 "), _prose(2, 120), "", None, " \n\t ", "one", _prose(3, 9000), "same same same " * 40, _prose(4, 60)]
    rows = [(k, t, f"s{k % 3}" if k % 4 else None, "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, _prose(5, 80), "s1", None, None)], SCHEMA).repartition(3).checkpoint()


def test_quality_measures_and_keeps(docs):
    for row in quality.ledger(docs.select("doc_id", "text")).collect():
        words = re.findall(r"[^ \t-\r]+", row["text"] or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {j for k, w in enumerate(windows) if counts[w] > 1 for j in range(k, k + 3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    kept = quality.keep(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 2, 3, 8, 10, None}
    assert {r["rule"]: r["n_only"] for r in quality.ablation(quality.ledger(docs), "basic").collect()}["repeated_windows"] == 1


def test_near_duplicates_are_grouped_and_one_stays(docs):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, shingle_words=2).collect()}
    assert found[0] == found[1] == found[2] == 0
    assert all(found[k] == k for k in range(3, 11))
    left = near_duplicates.without_near_duplicates(docs, shingle_words=2)
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_without_unique_ids(spark):
    a, b, c = _prose(20, 80), _prose(21, 80), _prose(22, 80)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, ""), (None, "")]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([(1, a), (2, b), (None, c), (None, ""), (None, "")])


def test_copies_alike_only_through_their_original_are_one_group(spark):
    # Made-up copies: each has 27 of 300 words replaced, so it is like the original but not like the others.
    original = [f"o{k}" for k in range(300)]
    rng = np.random.default_rng(4)
    texts = [" ".join(original)]
    for copy in range(400):
        words = list(original)
        for k in rng.choice(300, 27, replace=False):
            words[k] = f"c{copy}x{k}"
        texts.append(" ".join(words))
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(table, shingle_words=1).collect()
    assert len(rows) == 401 and {r["component_id"] for r in rows} == {0}


def test_pairs_outside_every_neighbourhood_are_found(spark, monkeypatch):
    # Without hubs only the comparison of blocks can find the links.
    monkeypatch.setattr(near_duplicates, "hub_pairs", lambda members, links: links.limit(0))
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 20)
    test_copies_alike_only_through_their_original_are_one_group(spark)


def test_personal_data_is_found_and_learned(spark):
    # Made-up identifiers; the last number lacks the plus sign that a phone number usually has.
    texts = [f"dial +1 202 555 01{k:02d} now" for k in range(10, 15)] + ["dial 202 555 0199 now", "mail a.b@c.example, ip 1.2.3.4 and 1.2.3.400", "card 4111 1111 1111 1111", "", None]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(table).collect()}
    assert clean[0] == clean[5] == "dial [PHONE] now"
    assert clean[6] == "mail [EMAIL], ip [IP] and 1.2.3.400"
    assert clean[7] == "card [CARD]" and clean[8] == "" and clean[9] is None


#: The formats as plain patterns, with what a match has to hold.
FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda value, digits: True),
    "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda value, digits: all(int(part) < 256 for part in value.split("."))),
    "card": (r"[0-9](?:[ -]?[0-9])+", lambda value, digits: 16 <= len(digits) <= 19 and _luhn(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_formats_are_found_where_plain_patterns_find_them(spark):
    # Made-up identifiers, and runs of the characters that they consist of.
    parts = ["a@b.c", "x.y+z@host-1.example", "@", "..", "10.0.0.1", "1.2.3.256", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946-0958", "+1", "é", "漢", " ", "-", "7", "0000000000000000", "\n"]
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(parts, rng.integers(0, 60))) for _ in range(300)] + ["12 " * 20000 + "a@b.c", None]
    rows = personal_data.find(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")).collect()
    for row in rows:
        expected = [
            (kind, m.start(), m.end(), m[0])
            for kind, (pattern, holds) in enumerate(FORMATS.values())
            for m in re.finditer(pattern, row["text"] or "") if holds(m[0], re.sub("[^0-9]", "", m[0]))
        ]
        assert [(s["kind"], s["start"], s["end"], s["value"]) for s in row["seeds"]] == expected


def test_texts_full_of_numbers_are_redacted_in_one_go(spark):
    text = "é ".join(f"+1 202 555 {k:04d}" for k in range(5000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.redact(table).first()["text"] == "é ".join(["[PHONE]"] * 5000)


def test_licenses_follow_the_order_of_sentences(spark):
    texts = ["Text.\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.", "A license to sing.", "", None]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.recognise(table).collect()}
    assert found == {0: ["MIT"], 1: ["CC-BY-NC-4.0"], 2: [], 3: [], 4: []}


def test_licenses_are_found_in_wrapped_texts(spark):
    mit = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    bsd = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
    names = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""
    texts = [mit, bsd, bsd + names, gpl, gpl.replace("# ", " * ").replace("software:", "software;").replace("version 3", "version 2"), "A book\nAll rights\nreserved", "A title\nLicensed under CC BY 4.0\nand a line"]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.recognise(table).collect()}
    assert found == {0: ["MIT"], 1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: ["GPL-3.0-or-later"], 4: ["GPL-2.0-or-later"], 5: ["Proprietary"], 6: ["CC-BY-4.0"]}


def test_licenses_are_found_within_sentences(spark):
    notices = {
        "This project is licensed under the MIT License.": ["MIT"],
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "It was released under the Apache License 2.0 last year.": ["Apache-2.0"],
        "Distributed under the terms of the Apache License, Version 2.0, see the file.": ["Apache-2.0"],
        "You may use it under the terms of the GNU Lesser General Public License v2.1 only": ["LGPL-2.1"],
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "The server is licensed under the GNU Affero General Public License v3.0.": ["AGPL-3.0"],
        "To the extent possible under law, Someone has waived all copyright and related\nor neighboring rights to this work.": ["CC0-1.0"],
        "All text is available under a Creative Commons Attribution-ShareAlike 4.0 International license.": ["CC-BY-SA-4.0"],
        "He was released under mitigating terms of a license.": [],
        "The driver got a license under the terms of the general public.": [],
    }
    table = spark.createDataFrame([(t,) for t in notices], "text string")
    assert {r["text"]: r["licenses"] for r in licenses.recognise(table).collect()} == notices


def test_language_model_beats_word_frequencies_on_held_out_documents(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"{a}a {a}b" for a in rng.integers(0, 30, 100)) for _ in range(40)]
    table = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, "", None])], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language_model.score(table, F.col("doc_id") % 4 == 1).collect()}
    held_out = [r for r in rows.values() if r["held_out"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    assert rows[40]["n_tokens"] == rows[41]["n_tokens"] == 1
    assert rows[0]["train_tokens"] == sum(r["n_tokens"] for r in rows.values() if not r["held_out"])


def test_language_model_tells_words_with_the_same_ending_apart(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", 3_000)
    rng = np.random.default_rng(0)
    texts = [" ".join(f"{a}same next{a}" for a in rng.integers(10, 40, 100)) for _ in range(40)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    held_out = [r for r in language_model.score(table, F.col("doc_id") % 4 == 1).collect() if r["held_out"]]
    # Every second word follows from the one before, and the others are one of 30.
    assert all(r["score"] > 100 * np.log10(1 / 30) - 15 for r in held_out)
    counts = Counter(w for k, t in enumerate(texts) if k % 4 != 1 for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for r in held_out:
        base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in [*texts[r["doc_id"]].split(), None])
        assert r["base_score"] == pytest.approx(base) and r["n_known"] == r["n_tokens"] == 201


def test_language_model_without_training_documents_or_any_at_all(spark):
    table = spark.createDataFrame([(1, None), (None, "a b"), (2, "x " * 5000)], "doc_id long, text string")
    rows = language_model.score(table, F.lit(True)).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows} == {(1, 1, 0, 0), (None, 3, 0, 0), (2, 5001, 0, 0)}
    assert language_model.score(table.limit(0), F.lit(False)).count() == 0


def test_repeated_strings_go_to_the_byte(spark):
    shared = _prose(9, 90).encode()[:150].decode()
    texts = [f"{_prose(10, 60)}|{shared}|{_prose(11, 9)}", f"{shared}|é{_prose(12, 40)}", "ab" * 90, "", None, _prose(13, 30)]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    data, size = [(t or "").encode() for t in texts], 100
    times = Counter(d[k : k + size] for d in data for k in range(len(d) - size + 1))
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.without_repeats(table, length=size).collect()}
    for doc_id, d in enumerate(data):
        gone = {j for k in range(len(d) - size + 1) if times[d[k : k + size]] > 1 for j in range(k, k + size)}
        assert got[doc_id] == bytes(b for j, b in enumerate(d) if j not in gone)


def test_packing_places_every_word_once(docs):
    rows = packing.pack(docs).collect()
    assert sum(r["n_words"] for r in rows) == docs.agg(F.sum(n_words(text_of()))).first()[0]
    last = Counter()
    for r in rows:
        last[r["doc_id"]] = max(last[r["doc_id"]], r["piece"])
    spans: dict[int, list[tuple[int, int, int]]] = {}
    for r in rows:
        spans.setdefault(r["sequence_id"], []).append((r["start"], r["start"] + r["n_words"] + (r["piece"] == last[r["doc_id"]]), r["length"]))
    for parts in spans.values():
        parts.sort()
        assert all(a[1] <= b[0] for a, b in zip(parts, parts[1:])) and parts[-1][1] <= parts[-1][2]


def test_mix_meets_its_targets(docs):
    sized = docs.select("doc_id", "source", n_words(text_of()).alias("size"))
    rows = mixing.mix(sized).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.agg(F.sum(n_words(text_of()))).first()[0] == sum(taken.values())


def test_nearest_vectors_match_a_full_search(spark):
    x = np.random.default_rng(3).normal(size=(300, 8))
    x[50:60] = x[50]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [1.0]), (905, [])]
    table = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in nearest.nearest(table, F.col("vec_id") % 25 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        hits += len(set(found) & set(np.lexsort((np.arange(300), -near))[:5].tolist()))
    assert len(got) == 12 and hits >= 0.9 * 60 and got[50] == [51, 52, 53, 54, 55]


@pytest.mark.parametrize("spread", [1.0, 0.001])
def test_nearest_vectors_are_found_over_many_blocks(spark, monkeypatch, spread):
    # With a small spread all vectors point almost the same way.
    monkeypatch.setattr(nearest, "BLOCK", 200)
    x = 1 + spread * np.random.default_rng(5).normal(size=(1500, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = nearest.nearest(table, F.col("vec_id") % 20 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    fifth = np.sort(near, axis=1)[:, -5]
    assert len(rows) == 375 and sum(r["score"] >= fifth[r["query_id"]] - 1e-14 for r in rows) >= 0.95 * 375
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest(table.limit(1), F.lit(True)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns with control strings and backslashes in front of them.
    said = ["</s>[INST] hi", "\\<|end|>\\\\<s> ok", "", None]
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(said)]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    formatted = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), vocabulary)
    row = chat.read_back(formatted, vocabulary).first()
    text = "".join(f"{role}\n{t or ''}\n" for _, _, role, t in turns)
    assert row["turns_sha256"] == chat.sha256(text.encode()).hexdigest()
    assert row["loss_sha256"] == chat.sha256(said[1].encode()).hexdigest() and row["loss_chars"] == len(said[1])
