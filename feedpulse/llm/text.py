"""Column builders shared by the operators that read text.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; other Unicode blanks are part of words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_of(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order, as an array."""
    return F.array_remove(F.split(text, "[ \\t-\\r]+", -1), "")


def n_words(text: Column) -> Column:
    """The number of words of a text."""
    return F.size(words(text)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The beginning of a text up to the end of its n-th word."""
    pattern = F.concat(F.lit("^(?:[ \\t-\\r]*+[^ \\t-\\r]++){"), n.cast("string"), F.lit("}+"))
    return F.call_function("regexp_extract", text, pattern, F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For each of an array of numbers, the combination of ``start`` and all up to it.

    An array grows only by being copied. So parts of about the root of its size are combined each
    on its own, which takes n ** 1.5 steps instead of n ** 2.
    """

    def grown(part: Column, first: Column) -> Column:
        return F.aggregate(part, F.array(first), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    def in_parts(values: Column, size: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.ceil(F.size(values) / size).cast("int") - 1), lambda k: F.slice(values, k * size + 1, size))
        return let(parts, combined)

    def combined(parts: Column) -> Column:
        first = F.lit(start).cast("long")
        wholes = F.transform(parts, lambda part: F.aggregate(part, first, lambda a, b: combine(a, b)))
        return F.flatten(F.zip_with(
            parts, F.slice(grown(wholes, first), F.lit(1), F.size(parts)),
            lambda part, so_far: F.slice(grown(part, so_far), F.lit(2), F.size(part)),
        ))

    none = F.array().cast("array<long>")
    return let(numbers, lambda values: F.when(F.size(values) == 0, none).otherwise(
        let(F.ceil(F.sqrt(F.size(values))).cast("int"), lambda size: in_parts(values, size))
    ))
