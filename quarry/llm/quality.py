"""Line-first quality rules: clean a document line by line, then judge it by
what is left.

Every line with a word is tested for end punctuation, stray symbols, shouting,
navigation and boilerplate.  Failing lines are removed; a document that loses
too much of its text is rejected.  Everything is a column expression, so a
document never leaves its row and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import bind, covered, split_words, window_starts

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: A sentence may end with one of these, and then with closing quotes or brackets.
SENTENCE_END = r"[.!?:;…。！？][\"'»”’)\]]*\s*$"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    r"cookie|javascript|terms of (use|service)|privacy policy|all rights reserved|lorem ipsum"
    r"|(sign|log) ?in|subscribe|click here|read more|share (this|on)|back to top|skip to (main )?content"
)
#: Links in a row, as menus and breadcrumbs have them.
NAVIGATION = r"(\S+ ?[|»›>•] ?){3,}"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
MAX_LOST = 0.5


def failed_line(line: Column, n_symbols: Column) -> Column:
    """Whether a line is removed, given how many symbols it has.

    It fails when more than one in twenty of its characters is a symbol, when it has
    letters but no small one (shouting), when it is short and reads like a menu
    or page boilerplate, or when it is long and has no sentence mark at all.
    """
    n_chars = F.length(line)
    small_print = F.lower(line)
    return (
        (n_symbols * 20 > n_chars)
        | ((n_chars >= 10) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"))
        | ((n_chars <= 200) & (line.rlike(NAVIGATION) | small_print.rlike(BOILERPLATE)))
        | ((n_chars >= 60) & ~F.right(line, F.lit(4)).rlike(SENTENCE_END) & ~line.rlike(r"[.!?]\s"))
    )


def _repeated_words(words: Column) -> Column:
    """Words inside any window that occurs twice or more in the same text."""
    def key(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + k) for k in range(REPEAT_WINDOW)))

    def starts(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, k: (F.get(windows, k + 1)["h"] == w["h"])
                         | ((k > 0) & (F.get(windows, k - 1)["h"] == w["h"])))
        return F.sort_array(F.transform(twice, lambda w: w["i"]))

    def count(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Sorting is only needed where some window does occur twice.
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(
            bind(bind(ordered, starts), lambda found: covered(found, REPEAT_WINDOW)))

    return bind(F.transform(window_starts(words, REPEAT_WINDOW), key), count)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """One verdict per document: ``id_col``, the counts, ``base_failed``,
    ``clean_text`` (the lines that passed), ``lost`` (share of the words'
    characters removed) and ``kept``.

    A null or empty text has no words: it fails and its clean text is empty.
    Repeated rows are judged alike; other input columns are not returned, so
    their names cannot clash.
    """
    def size_of(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line))

    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    base = base.select("id", "text", split_words(F.col("text")).alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    base = base.withColumn("symbols", F.transform(
        "lines", lambda line: F.length(line) - F.length(F.translate(line, SYMBOLS, ""))))
    counted = base.select(
        "id", "lines",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.aggregate("symbols", F.lit(0), lambda total, n: total + n).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        bind(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"),
        F.filter("lines", lambda line, i: ~failed_line(line, F.get("symbols", i))).alias("good"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    lost = F.when(size_of(F.col("lines")) > 0, 1 - size_of(F.col("good")) / size_of(F.col("lines"))).otherwise(0.0)
    return counted.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), F.array_join("good", "\n").alias("clean_text"), lost.alias("lost"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("clean_text")
