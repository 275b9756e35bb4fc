"""Text operators as built-in column expressions.

Tokenizing, stop-word removal, number spelling and n-grams are expressed
with Spark's array and regular-expression functions, so they run in the JVM
per row.  Stop lists and lexicons, whose size is checked, become part of the
expressions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_RUN = r"[\p{L}\p{N}_]+"
TERM_RUN = r"[\p{L}\p{N}_]{2,}"
WHITESPACE = r"\s+"
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"

# Words added to the base English stop list for product reviews, and the
# negations kept because they carry sentiment.
DOMAIN_STOP_WORDS = ["games", "gameplay", "playing", "enjoy", "purchase", "rent"]
KEPT_NEGATIONS = ["no", "not"]

#: Rows of a stop list or lexicon.
MAX_LISTED_WORDS = 20_000

# English number words: units and teens (0-19), then tens (20-90).
UNITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten",
         "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen",
         "nineteen"]
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
SCALES = [(10 ** 9, "billion"), (10 ** 6, "million"), (10 ** 3, "thousand")]


def _accent_table() -> tuple[str, str]:
    """Every letter whose Unicode decomposition is a base letter plus
    combining marks, and those base letters; letters without such a
    decomposition (ß, æ, ø, ...) are left out."""
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0x20000)):
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def stop_set(words: DataFrame, extra: Iterable[str] = DOMAIN_STOP_WORDS, keep: Iterable[str] = KEPT_NEGATIONS) -> list[str]:
    """The ``word`` column of a stop list plus ``extra``, minus ``keep``."""
    return sorted(({row.word for row in _bounded(words.select("word"))} | set(extra)) - set(keep))


def lemma_map(lexicon: DataFrame) -> dict[str, str]:
    """``form`` to ``lemma`` of a lexicon."""
    return {row.form: row.lemma for row in _bounded(lexicon.select("form", "lemma"))}


def _bounded(words: DataFrame) -> list:
    """The rows of a word list, which becomes part of an expression and must be small for that."""
    rows = words.limit(MAX_LISTED_WORDS + 1).collect()
    if len(rows) > MAX_LISTED_WORDS:
        raise ValueError(f"a word list may have {MAX_LISTED_WORDS} rows at most")
    return rows


def word_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, digits and underscore, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def whitespace_words(text: Column) -> Column:
    """Lower-cased text split on runs of white space, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), WHITESPACE), lambda w: w != "")


def drop_words(tokens: Column, stop: Sequence[str]) -> Column:
    """Tokens not in ``stop``, order and repeats kept."""
    return F.filter(tokens, lambda t: ~t.isin(sorted(set(stop))))


def lemmatize(tokens: Column, lemmas: dict[str, str]) -> Column:
    """Tokens with each one that is a form replaced by its lemma."""
    if not lemmas:
        return tokens
    pairs = F.create_map(*(F.lit(word) for pair in sorted(lemmas.items()) for word in pair))
    # The set is hashed and the map is not, so only forms are looked up in the map.
    return F.transform(tokens, lambda t: F.when(t.isin(sorted(lemmas)), F.element_at(pairs, t)).otherwise(t))


def _below_hundred(r: Column) -> Column:
    units = F.array(*[F.lit(w) for w in UNITS])
    tens = F.array(*[F.lit(w) for w in TENS])
    tens_word = F.element_at(tens, (F.floor(r / 10) + 1).cast("int"))
    unit_word = F.element_at(units, ((r % 10) + 1).cast("int"))
    return F.when(r < 20, F.element_at(units, (r + 1).cast("int"))).otherwise(
        F.when(r % 10 == 0, tens_word).otherwise(F.concat(tens_word, F.lit("-"), unit_word)))


def _group_words(g: Column) -> Column:
    """Words of 1..999: 'one hundred and five', 'twenty-one'."""
    units = F.array(*[F.lit(w) for w in UNITS])
    h = F.floor(g / 100)
    r = g % 100
    hundreds = F.concat(F.element_at(units, (h + 1).cast("int")), F.lit(" hundred"))
    return F.when(h == 0, _below_hundred(r)).when(r == 0, hundreds).otherwise(
        F.concat(hundreds, F.lit(" and "), _below_hundred(r)))


def spell_number(token: Column) -> Column:
    """English cardinal of a token made only of ASCII digits; groups of
    thousands joined by ', '.  Tokens above 999,999,999,999 and non-digit
    tokens are returned unchanged."""
    digits = F.regexp_replace(token, "^0+", "")
    n = F.when(F.length(digits).between(1, 12), digits).cast("long")
    parts = []
    for size, name in SCALES:
        g = F.floor(n / size) % 1000
        parts.append(F.when(g > 0, F.concat(_group_words(g), F.lit(" " + name))))
    u = n % 1000
    parts.append(F.when(u > 0, _group_words(u)))
    words = F.concat_ws(", ", *parts)
    is_digits = token.rlike("^[0-9]+$")
    return (F.when(~is_digits, token)
            .when(F.length(digits) == 0, F.lit("zero"))
            .when(F.length(digits) > 12, token)
            .otherwise(words))


def spell_numbers(tokens: Column) -> Column:
    return F.transform(tokens, spell_number)


def strip_accents(text: Column) -> Column:
    """Text without combining marks, whether they stand alone or in a letter."""
    return F.translate(F.regexp_replace(text, r"\p{M}+", ""), ACCENTED, UNACCENTED)


def ngrams(words: Column, n: int) -> Column:
    """Consecutive ``n``-word sequences joined by one space; none for short
    texts.  Built by zipping the word array with its shifted copies, so each
    array is evaluated once per row and the cost is linear in its length."""
    size = F.size(words)
    acc = words
    for j in range(1, n):
        acc = F.zip_with(acc, F.slice(words, j + 1, F.greatest(size - j, F.lit(1))),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    grams = F.slice(acc, 1, F.greatest(size - n + 1, F.lit(1)))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def vocabulary_terms(text: Column) -> Column:
    """Unigrams and adjacent-pair bigrams of accent-stripped, lower-cased
    tokens of two or more word characters."""
    toks = F.regexp_extract_all(strip_accents(F.lower(text)), F.lit(TERM_RUN), 0)
    return F.concat(toks, ngrams(toks, 2))
