"""Rule-based quality filter built on a ledger of failures.

``ledger`` measures every document once and stores, beside the measurements, one bit per
failed rule. A policy is a versioned set of rules: applying it, or asking how many documents
each of its rules alone removes, reads the stored bits and never the texts again.

Everything is an expression over one row, so the job is a single pass without a shuffle;
an ablation shuffles one row per distinct set of failures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text import text_of, words

SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]+"

#: Name of each rule and when a document fails it. A rule's bit is its place in this list,
#: so new rules go to the end and none is ever removed.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("capitals", "2 * n_capitals > word_chars"),
]

#: Rules whose failure rejects a document, by version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "basic": ("few_words", "repeated_windows"),
    "standard": ("few_words", "repeated_windows", "symbols", "repeated_lines", "word_length", "capitals"),
}


def _characters(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements: n_words, word_chars, n_symbols, n_capitals, n_lines,
    n_dup_lines and n_repeat_words.

    Lines without a word don't count. ``n_repeat_words`` counts the words that lie in any
    window of three words found at least twice in the document; windows are compared by a
    64-bit hash. A NULL text measures as an empty one.
    """
    body = text_of(text)
    split_up = docs.withColumns({
        "_words": words(body),
        "_lines": F.filter(F.split(body, "\n", -1), lambda x: x.rlike("[^ \\t-\\r]")),
        "n_symbols": _characters(body, SYMBOLS),
        "n_capitals": _characters(body, CAPITALS),
    })
    hashed = split_up.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    windows = hashed.withColumn("_windows", F.expr(
        "transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)),"
        " (h, i) -> xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)))"
    )).drop("_hashes")
    # Sorting brings equal windows together. Sort keys are plain longs, a window's hash with
    # its lowest bits replaced by its place; neighbours are then compared by their full hashes.
    keyed = windows.withColumn("_bits", F.expr("CAST(ceil(log2(size(_windows) + 1)) AS INT)")).withColumn("_keys", F.expr(
        "CASE WHEN size(array_distinct(_windows)) < size(_windows) THEN sort_array(transform(_windows,"
        " (h, i) -> shiftleft(shiftright(h, _bits), _bits) | CAST(i AS LONG))) END"
    ))
    placed = keyed.withColumn("_places", F.expr("transform(_keys, k -> CAST(k & (shiftleft(1L, _bits) - 1) AS INT))"))
    repeated = placed.withColumn("_repeated", F.expr(
        "filter(_places, (i, k) -> coalesce(_windows[i] = get(_windows, get(_places, k - 1)), false)"
        " OR coalesce(_windows[i] = get(_windows, get(_places, k + 1)), false))"
    )).drop("_windows", "_bits", "_keys", "_places")
    covered = "size(array_distinct(flatten(transform(_repeated, i -> array(i, i + 1, i + 2)))))"
    return repeated.withColumn(
        "n_repeat_words", F.expr(f"CASE WHEN _repeated IS NULL THEN 0L ELSE CAST({covered} AS LONG) END")
    ).drop("_repeated")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their measurements and ``failures``, one bit per failed rule."""
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, (_, fails) in enumerate(RULES)]
    return measure(docs, text).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules, by name."""
    places = {name: k for k, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in rules)


def passes(policy: str) -> Column:
    """True where a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def keep(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The documents that pass a policy, with their own columns only.

    The number of documents judged is observed under the name ``quality_ledger``. This also
    keeps the optimiser from moving the filter below the measurements, where it would take
    them anew for every reference.
    """
    entries = ledger(docs.select("text", F.struct(*docs.columns).alias("_row")))
    entries = entries.observe("quality_ledger", F.count(F.lit(1)).alias("documents"))
    return entries.where(passes(policy)).select("_row.*")


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """rule, n_failed, n_only: documents that fail each rule of a policy, and those that no
    other rule of it would reject, so that dropping the rule would bring them back."""
    sets = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("f")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_rule = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).cast("long").alias("bit")) for name in POLICIES[policy]
    ])
    return (
        sets.select("f", "n", F.explode(per_rule).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.expr("CASE WHEN f & r.bit <> 0 THEN n ELSE 0 END")).alias("n_failed"),
            F.sum(F.expr("CASE WHEN f = r.bit THEN n ELSE 0 END")).alias("n_only"),
        )
    )
