"""Format-preserving pseudonyms for personal data in texts.

Card and phone numbers, IP addresses and dates are validated and then permuted
within their own format by a keyed Feistel network: a card number becomes
another valid card number, a date another date.  The permutation is one-to-one,
so equal values stay equal in every document and different ones stay different.
E-mail addresses keep their shape, with names from a keyed hash.  Everything is
a column expression and works on one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import bind

ROUNDS = 8
#: Days from FIRST_DAY in which dates are permuted: up to 2199-09-25.
FIRST_DAY, DAY_ROWS, DAY_COLUMNS = "1800-01-01", 400, 365
#: Steps to a day of the same kind, at most; more are needed with a probability below 1e-20.
DAY_STEPS = 100

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[/.]\d{1,2}[/.]\d{4})(?![/.-]?\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
ANY = "|".join((EMAIL, ADDRESS, DATE, PHONE, CARD))


def feistel(left: Column, right: Column, rows: Column, columns: Column, key: str) -> Column:
    """Permute the pair (``left`` below ``rows``, ``right`` below ``columns``); a struct of the two.

    In every round one half is shifted by a keyed hash of the other, which can
    be undone, so the whole is one-to-one.
    """
    def shift(state: Column, turn: Column, half: str) -> Column:
        hashed = F.sha2(F.concat_ws("|", F.lit(key), turn, rows, columns, state[half]), 256)
        return F.pmod(F.xxhash64(hashed), F.lit(1 << 40))

    def step(state: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, F.struct(
            ((state["l"] + shift(state, turn, "r")) % rows).alias("l"), state["r"].alias("r"))).otherwise(F.struct(
                state["l"].alias("l"), ((state["r"] + shift(state, turn, "l")) % columns).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 18), one-to-one."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = [F.pow(F.lit(10.0), n).cast("bigint") for n in (half, rest)]
    mixed = feistel(F.left(digits, half), F.right(digits, rest), *size, key)
    return bind(mixed, lambda m: F.concat(F.lpad(m["l"].cast("string"), half, "0"), F.lpad(m["r"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right, the last excluded, doubled."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _fill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""
    def put(state: Column, mark: Column) -> Column:
        is_digit = mark.rlike("[0-9]")
        return F.struct(F.concat(state["s"], F.when(is_digit, F.substring(digits, state["k"] + 1, F.lit(1))).otherwise(mark)).alias("s"),
                        (state["k"] + is_digit.cast("int")).alias("k"))

    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("s"), F.lit(0).alias("k")), put, lambda end: end["s"])


def _card(found: Column, key: str) -> Column:
    def replace(digits: Column) -> Column:
        body = permute_digits(F.left(digits, F.length(digits) - 1), key)
        checked = bind(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0, bind(checked, lambda new: _fill(found, new))).otherwise(found)

    return bind(F.regexp_replace(found, r"\D", ""), replace)


def _phone(found: Column, key: str) -> Column:
    """The country code stays, the rest of the number is permuted."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])|^", 0)
    return bind(code, lambda c: F.concat(c, bind(F.substring(found, F.length(c) + 1, F.length(found)), lambda rest: bind(
        permute_digits(F.regexp_replace(rest, r"\D", ""), key), lambda new: _fill(rest, new)))))


def _address(found: Column, key: str) -> Column:
    def replace(parts: Column) -> Column:
        half = F.lit(1 << 16)
        mixed = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], half, half, key)
        new = bind(mixed, lambda m: F.concat_ws(".", *(F.pmod(F.shiftright(m[h], n), F.lit(256)).cast("string")
                                                       for h in "lr" for n in (8, 0))))
        return F.when(F.array_max(parts) < 256, new).otherwise(found)

    return bind(F.split(found, r"\.").cast("array<int>"), replace)


def _permute_day(number: Column, key: str) -> Column:
    """Another day, one-to-one; a day of the month above 12 stays above 12 and others stay below.

    So a date that can only be read month first, or day first, becomes another
    of its kind, and no two dates get the same text.  The permutation is
    repeated until it meets such a day, after two steps on average.
    """
    def is_late(n: Column) -> Column:
        return F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), n)) > 12

    def step(state: Column, _: Column) -> Column:
        mixed = feistel(F.floor(state["n"] / DAY_COLUMNS), state["n"] % DAY_COLUMNS, F.lit(DAY_ROWS), F.lit(DAY_COLUMNS), key)
        new = bind(mixed, lambda m: (m["l"] * DAY_COLUMNS + m["r"]).cast("int"))
        return F.when(state["done"], state).otherwise(
            bind(new, lambda n: F.struct(n.alias("n"), (is_late(n) == is_late(number)).alias("done"))))

    start = F.struct(number.alias("n"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(DAY_STEPS)), start, step, lambda end: end["n"])


def _date(found: Column, key: str) -> Column:
    """Dates with slashes are read day first, or month first where only that is a date, and written likewise."""
    iso = found.rlike("^[0-9]{4}")
    mark = F.regexp_extract(found, "[/.]", 0)
    short = found.rlike("(?:^|[/.])[0-9][/.]")
    dotted = F.translate(found, "/", ".")
    day_first = F.try_to_date(dotted, "d.M.yyyy")
    month_first = ~iso & (mark == "/") & day_first.isNull()
    day = F.when(iso, F.try_to_date(found, "yyyy-MM-dd")).when(month_first, F.try_to_date(dotted, "M.d.yyyy")).otherwise(day_first)

    def write(new: Column) -> Column:
        d, m = (F.when(short, F.date_format(new, part)).otherwise(F.date_format(new, part * 2)) for part in "dM")
        return F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(F.concat(
            F.when(month_first, m).otherwise(d), mark, F.when(month_first, d).otherwise(m), mark, F.date_format(new, "yyyy")))

    def replace(number: Column) -> Column:
        text = bind(F.date_add(F.lit(FIRST_DAY).cast("date"), _permute_day(number, key)), write)
        return F.when((number >= 0) & (number < DAY_ROWS * DAY_COLUMNS), text).otherwise(found)

    return bind(F.datediff(day, F.lit(FIRST_DAY).cast("date")), replace)


def _email(found: Column, key: str) -> Column:
    def name(part: Column) -> Column:
        return F.translate(F.left(F.sha2(F.concat_ws("|", F.lit(key), F.lower(part)), 256), F.lit(20)), "0123456789", "ghijklmnop")

    end = F.regexp_extract(found, r"\.[A-Za-z]+$", 0)
    return F.concat(name(F.substring_index(found, "@", 1)), F.lit("@"), name(F.substring_index(found, "@", -1)), end)


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match; a number or date that isn't valid stays as it is."""
    return (F.when(found.contains("@"), _email(found, key))
            .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
            .when(found.rlike(f"^(?:{PHONE})$"), _phone(found, key))
            .otherwise(_card(found, key)))


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``text`` with pseudonyms and ``n_replaced``.

    Null texts stay null with 0 replaced.  Repeated rows are treated alike;
    other input columns are not returned.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))

    def rebuild(pairs: Column) -> Column:
        joined = F.array_join(F.zip_with(pairs["rest"], pairs["new"], lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
        changed = F.size(F.filter(F.zip_with(pairs["old"], pairs["new"], lambda a, b: a != b), lambda x: x))
        return F.struct(joined.alias("text"), changed.cast("long").alias("n"))

    def replace(old: Column) -> Column:
        return bind(F.struct(F.split(text, ANY, -1).alias("rest"), old.alias("old"),
                             F.transform(old, lambda match: pseudonym(match, key)).alias("new")), rebuild)

    done = F.when(text.rlike(ANY), bind(found, replace)).otherwise(F.struct(text.alias("text"), F.lit(0).cast("long").alias("n")))
    return docs.select(F.col(id_col).alias("id"), done.alias("done")).select(
        F.col("id").alias(id_col), F.col("done.text").alias("text"), F.col("done.n").alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced; the key comes from ``spark.quarry.pseudonym.key``."""
    return pseudonymize(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.conf.get("spark.quarry.pseudonym.key", "local"))
