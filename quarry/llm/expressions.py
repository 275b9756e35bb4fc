"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: the characters between words.
SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda is otherwise computed again for every
    array element.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def split_words(text: Column, separators: str = SPACE) -> Column:
    """Words between runs of ``separators``; no words for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda word: word != "")


def window_starts(words: Column, length: int) -> Column:
    """Start positions (from 0) of the full windows of ``length`` words."""
    none = F.array().cast("array<int>")
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(none)


def covered(starts: Column, length: int) -> Column:
    """How many positions windows of ``length`` cover, given sorted distinct starts."""
    def step(start: Column, k: Column) -> Column:
        return F.least(F.lit(length), F.coalesce(F.get(starts, k + 1) - start, F.lit(length)))

    return F.aggregate(F.transform(starts, step), F.lit(0), lambda total, n: total + n)
