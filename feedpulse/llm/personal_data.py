"""Personal data in texts: fixed formats, and look-alikes learned from their context.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual formats are
the seeds. Each seed names a pattern: the last word before it, with its kind. Numbers and
addresses that only resemble an identifier (a phone number without ``+``, a mistyped card,
``name (at) host``) form a graph with the patterns they stand in. A pattern is trusted when
identifiers of its kind often follow its word and most look-alikes there are known; the other
values found in a trusted pattern become known too, wherever they stand, which can make further
patterns trusted. This goes on until no value is added.

Patterns and values are counted over all documents; texts stay where they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.small_tables import BROADCAST_ROWS, broadcast_if_small
from feedpulse.llm.text import let, running, text_of

#: Formats, written so that a search never returns to characters it has read.
#: An address starts where its run of characters does, or where the last match has ended.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(FORMATS)
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NUMBER = r"(?<![\pL\pN])[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+(?![\pL\pN])"
ADDRESS = r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++"

MIN_SEEDS = 3  # distinct known values that a trusted pattern has
MIN_KNOWN = 0.5  # share of them among all values in the pattern
MIN_FOLLOWED = 0.2  # share of the word's occurrences that such a value follows

SPANS = "array<struct<kind:int,start:int,end:int,value:string,context:string,end_byte:int>>"
PLACES = "array<struct<kind:int,start:int,end:int,end_byte:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True for a number whose last digit is right by Luhn's checksum."""

    def weighed(place: Column) -> Column:
        digit = digits.substr(F.length(digits) - place + 1, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise((digit * 2) % 10 + F.floor(digit / 5).cast("int"))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + weighed(place)) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.length(digits).between(16, 19) & luhn(digits),
        "phone": F.length(digits).between(8, 15),
    }[kind]


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, with their places and the word before. Matches are ASCII."""
    before = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(gaps: Column, values: Column) -> Column:
        def ends(length: Callable[[Column], Column]) -> Column:
            steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: (length(gap) + F.length(value)).cast("long"))
            return running(steps, lambda a, b: a + b)

        return F.zip_with(
            F.arrays_zip(gaps.alias("gap"), values.alias("value")), F.arrays_zip(ends(F.length).alias("end"), ends(F.octet_length).alias("end_byte")),
            lambda part, place: F.struct(
                F.lit(kind).alias("kind"), (place["end"] - F.length(part["value"])).cast("int").alias("start"), place["end"].cast("int").alias("end"),
                part["value"].alias("value"), F.lower(F.regexp_extract(F.right(part["gap"], F.lit(48)), r"(\pL+)\PL*$", 1)).alias("context"),
                place["end_byte"].cast("int").alias("end_byte"),
            ),
        )

    spans = let(before, lambda gaps: let(found, lambda values: placed(gaps, values)))
    return F.filter(spans, lambda s: s["value"].isNotNull()).cast(SPANS)


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``others`` that overlap none of ``spans``, by start."""
    far = 2**31 - 1

    def chosen(both: Column) -> Column:
        reached = running(F.transform(both, lambda b: F.when(b["own"], F.lit(0)).otherwise(b["end"]).cast("long")), F.greatest)
        starts = F.transform(both, lambda b: F.when(b["own"], F.lit(far)).otherwise(b["start"]).cast("long"))
        following = F.reverse(running(F.reverse(starts), F.least, far))
        near = F.zip_with(both, F.zip_with(reached, following, lambda end, start: F.struct(end.alias("end"), start.alias("start"))), lambda b, n: F.struct(b.alias("b"), n.alias("n")))
        free = F.filter(near, lambda x: x["b"]["own"] & (x["n"]["end"] <= x["b"]["start"]) & (x["n"]["start"] >= x["b"]["end"]))
        return F.transform(free, lambda x: x["b"]["span"])

    def marked(own: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"), s.alias("span"))

    return let(F.sort_array(F.concat(F.transform(others, marked(True)), F.transform(spans, marked(False)))), chosen)


def scan(docs: DataFrame) -> DataFrame:
    """Add ``seeds``, the identifiers in usual formats, and ``lookalikes``, further numbers
    and addresses that overlap none of them. A NULL text holds nothing."""
    text, none = text_of(), F.array().cast(SPANS)
    has = {"email": F.contains(text, F.lit("@")), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": F.contains(text, F.lit("+"))}

    def valid(kind: str) -> Column:
        matches = _matches(text, FORMATS[kind], KINDS.index(kind))
        return F.when(has[kind], F.filter(matches, lambda s: _holds(kind, s["value"]))).otherwise(none)

    others = F.concat(
        F.when(has["card"], _matches(text, NUMBER, -1)).otherwise(none),
        F.when(text.rlike(r"(?i)[(\[]at[)\]]"), _matches(text, ADDRESS, KINDS.index("email"))).otherwise(none),
    )
    return docs.withColumn("seeds", F.concat(*map(valid, KINDS))).withColumn("_others", others).withColumn(
        "lookalikes",
        F.when((F.size("seeds") > 0) & (F.size("_others") > 0), _apart(F.col("seeds"), F.col("_others"))).otherwise(F.col("_others")),
    ).drop("_others")


def _values(spans: DataFrame) -> DataFrame:
    """Each span once for every kind it may be, with its value in a common spelling."""
    number = _digits(F.col("s.value"))
    may_be = F.when(F.col("s.kind") >= 0, F.array("s.kind")).otherwise(F.array_compact(F.array(
        F.when(F.length(number).between(13, 19), KINDS.index("card")), F.when(F.length(number).between(7, 15), KINDS.index("phone"))
    )))
    value = F.when(F.col("s.kind") == KINDS.index("email"), F.lower("s.value")).otherwise(
        F.when(F.col("s.kind") == KINDS.index("ip"), F.col("s.value")).otherwise(number)
    )
    return spans.withColumn("kind", F.explode(may_be)).withColumn("value", value).withColumn("context", F.col("s.context"))


def known_values(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """kind and value of every look-alike that the patterns of the corpus show to be an identifier."""
    seeds = _values(scanned.select(F.explode("seeds").alias("s"))).groupBy("context", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    others = _values(scanned.select(F.explode("lookalikes").alias("s"))).groupBy("context", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    places = seeds.withColumn("seed", F.lit(True)).unionByName(others.withColumn("seed", F.lit(False))).where("context <> ''").checkpoint()

    # Only words that stand before enough different values can make a pattern.
    words = places.groupBy("context", "kind").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MIN_SEEDS).select("context").distinct()
    texts = docs.select(F.explode(F.regexp_extract_all(F.lower(text_of()), F.lit(r"\pL+"), F.lit(0))).alias("context"))
    seen = texts.join(broadcast_if_small(words), "context", "left_semi").groupBy("context").agg(F.count(F.lit(1)).alias("n_word"))
    places = places.join(seen, "context").checkpoint()

    known = places.where("seed").select("kind", "value").distinct().checkpoint()
    learned = known.limit(0)
    while True:
        marked = places.join(known.withColumn("known", F.lit(True)), ["kind", "value"], "left")
        trusted = marked.groupBy("context", "kind").agg(
            F.count("known").alias("n_known"), F.count(F.lit(1)).alias("n_all"), F.sum("n").alias("n_followed"), F.first("n_word").alias("n_word")
        ).where(
            (F.col("n_known") >= MIN_SEEDS)
            & (F.col("n_known") >= MIN_KNOWN * F.col("n_all"))
            & (F.col("n_followed") >= MIN_FOLLOWED * F.col("n_word"))
        )
        new = marked.where("known IS NULL").join(trusted.select("context", "kind"), ["context", "kind"]).select("kind", "value").distinct().checkpoint()
        if new.isEmpty():
            return learned
        known, learned = known.unionByName(new).checkpoint(), learned.unionByName(new)


def find(docs: DataFrame) -> DataFrame:
    """Add ``seeds`` and ``spans``: all identifiers as (kind, start, end), by kind and start.

    Places count code points from 0, the end is exclusive and ``kind`` is a place in KINDS;
    ``end_byte`` is the end in UTF-8.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64(text_of()))
    scanned = scan(keyed.select("_text_key", "text")).select("_text_key", "seeds", "lookalikes").checkpoint()
    learned = known_values(docs, scanned)
    places = (
        _values(scanned.select("_text_key", F.explode("lookalikes").alias("s")))
        .join(learned, ["kind", "value"])
        .groupBy("_text_key", "s.start", "s.end", "s.end_byte").agg(F.min("kind").alias("kind")).checkpoint()
    )
    added = places.groupBy("_text_key").agg(F.collect_list(F.struct("kind", "start", "end", "end_byte")).alias("_added"))
    if places.count() <= BROADCAST_ROWS:  # of a few numbers each
        added = F.broadcast(added)
    bare = F.transform("seeds", lambda s: F.struct(*[s[name].alias(name) for name in ("kind", "start", "end", "end_byte")]))
    return (
        scan(keyed).drop("lookalikes")
        .join(added, "_text_key", "left")
        .withColumn("spans", F.sort_array(F.concat(bare, F.coalesce("_added", F.array().cast(PLACES)))))
        .drop("_text_key", "_added")
    )


def _cut(text: Column, spans: Column) -> Column:
    """A text with the names of kinds for its spans."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def joined(whole: Column, found: Column) -> Column:
        # Matches are ASCII, so a span has as many bytes as code points.
        ends = running(F.transform(found, lambda s: s["end_byte"].cast("long")), F.greatest)
        before = F.concat(F.array(F.lit(0).cast("long")), ends)
        pieces = F.zip_with(found, F.slice(before, F.lit(1), F.size(found)), lambda s, at: let(
            s["end_byte"] - s["end"] + s["start"],
            lambda start: F.when(start >= at, F.concat(F.substring(whole, (at + 1).cast("int"), (start - at).cast("int")).cast("string"), names[s["kind"]])).otherwise(""),
        ))
        rest = F.substring(whole, (F.element_at(before, -1) + 1).cast("int"), F.octet_length(whole)).cast("string")
        return F.concat(F.array_join(pieces, ""), rest)

    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(*[s[name].alias(name) for name in ("start", "kind", "end", "end_byte")])))
    return let(text.cast("binary"), lambda whole: let(by_place, lambda found: joined(whole, found)))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]`` for every identifier.
    Where two overlap, the first one's name stands for both."""
    found = find(docs.select("text", F.struct(*docs.columns).alias("_row")))
    text = F.when(F.size("spans") > 0, _cut(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select(F.col("_row").withField("text", text).alias("_row")).select("_row.*")
