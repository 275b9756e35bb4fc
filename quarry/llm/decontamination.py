"""Benchmark decontamination: find and cut passages of test items in documents.

Test items are cut into windows of ten words.  The hashed windows form a small
table that is broadcast to every task, each document is scanned window by
window against it, and hits are verified by a second, independent hash.  Only
the hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.expressions import ascii_lower, bind, split_words, window_starts

#: Everything but ASCII letters and digits and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word before its capitals are lowered.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
#: Windows up to which the test table is broadcast (at most 40 bytes each);
#: a larger one is joined by a shuffle.
MAX_BROADCAST_WINDOWS = 2_000_000


def test_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def count_test_words(text: Column) -> Column:
    """The number of ``test_words``, without building them."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def _windows(words: Column, length: int) -> Column:
    """(start, length, two independent hashes) of every window of ``length`` words."""
    def window(i: Column) -> Column:
        part = [F.get(words, i + k) for k in range(length)]
        return F.struct(i.alias("start"), F.lit(length).alias("length"), F.xxhash64(*part).alias("key"),
                        F.hash(*part).alias("check"))

    return F.transform(window_starts(words, length), window)


def find_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              window: int = WINDOW, max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Windows of test items found in documents, one row per document with a hit:
    ``id``, ``text_hash``, ``spans`` (start and length in words) and ``item_ids``.

    An item shorter than the window is one window of its own length; an item or
    document without words (null, empty, punctuation only) never matches.
    """
    tests = items.select(F.col("item_id").cast("string").alias("item_id"), test_words(F.col("text")).alias("words"))
    tests = tests.where(F.size("words") > 0).withColumn("length", F.least(F.lit(window), F.size("words")))
    lengths = [row[0] for row in tests.select("length").distinct().collect()]  # at most ``window`` numbers
    id_type = docs.schema[id_col].dataType
    if not lengths:
        return docs.sparkSession.createDataFrame(
            [], f"id {id_type.simpleString()}, text_hash bigint, spans array<struct<start:int,length:int>>, "
                "item_ids array<string>")

    def item_windows(length: int) -> Column:
        return bind(F.col("words"), lambda words: _windows(words, length))

    test_windows = reduce(DataFrame.unionByName, [
        tests.where(F.col("length") == n).select("item_id", F.explode_outer(item_windows(n)).alias("w"))
        for n in lengths
    ]).select("item_id", "w.length", "w.key", "w.check").distinct()
    table = test_windows.groupBy("length", "key", "check").agg(F.collect_set("item_id").alias("items"))
    if test_windows.count() <= max_broadcast:
        table = F.broadcast(table)

    def all_windows(words: Column) -> Column:
        return F.concat(*(_windows(words, n) for n in lengths))

    # explode_outer, as explode would have Spark build the windows once more in a filter for empty arrays.
    hits = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.explode_outer(bind(test_words(F.col(text_col)), all_windows)).alias("w"),
    ).select("id", "text_hash", "w.start", "w.length", "w.key", "w.check").join(table, ["length", "key", "check"])
    return hits.groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))


def hit_positions(spans: Column) -> Column:
    """Distinct word positions inside any hit window."""
    return F.array_distinct(F.flatten(F.transform(
        spans, lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))


def decontaminate(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  window: int = WINDOW, max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``n_hit`` (words inside a test
    passage), ``item_ids``, ``contaminated`` and ``hits`` (positions of the hit words).

    Repeated rows and documents with equal ids keep their own row each, and null
    ids stay.  Other input columns are not returned.
    """
    found = find_hits(docs, items, id_col, text_col, window, max_broadcast)
    found = found.select("id", "text_hash", "item_ids", hit_positions(F.col("spans")).alias("hits"))
    every = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        count_test_words(F.col(text_col)).alias("n_words"))
    joined = every.alias("d").join(
        found.alias("f"), F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.text_hash") == F.col("f.text_hash")), "left")
    return joined.select(
        F.col("d.id").alias(id_col), "n_words",
        F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("hits").isNotNull().alias("contaminated"), "hits")


def remove_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW, max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """All columns of ``docs`` in ``row``, and ``text`` without the words of test passages and what separates them.

    A text without a hit stays as it is, null included.
    """
    found = find_hits(docs, items, id_col, text_col, window, max_broadcast)
    found = found.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), hit_positions(F.col("spans")).alias("hits"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")

    def without_hits(parts: Column) -> Column:
        # Words and what stands between them take turns; the first part may be either.
        first = F.when(parts[0].rlike(f"^{WORD}$"), 0).otherwise(1)
        cut = F.flatten(F.transform("hits", lambda k: F.array(2 * k + first, 2 * k + first + 1)))
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), cut),
                                        lambda i: F.get(parts, i)), "")

    parts = F.regexp_extract_all("text", F.lit(f"{WORD}|[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"), F.lit(0))
    return joined.select("row", F.when(F.col("hits").isNull(), F.col("text")).otherwise(bind(parts, without_hits)).alias("text"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of every document that repeats passages of the benchmark."""
    found = decontaminate(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
