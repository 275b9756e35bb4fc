"""Repeated passages of any position, by a sparse suffix array.

A full suffix array of a corpus has one entry per word.  Here only suffixes at
minimisers are kept: positions whose next words have the smallest hash of their
neighbourhood.  The choice depends on the words alone, so a passage that two
documents share has the same entry in both.  Entries whose words occur once are
dropped.  Around the others every passage of the least length gets a key of its
own, is compared with the first that reads alike, and each match is extended left
and right to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import save
from quarry.llm.near_lines import MULTIPLIER

#: Words that a passage must share to be reported.
MIN_WORDS = 50
#: Words that are hashed at a position.  Of MIN_WORDS - PREFIX + 1 positions in a row one is an entry.
PREFIX = 20
#: Positions of a text that are searched at a time.
BLOCK = 1 << 16


def rolled(marks: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` numbers in a row."""
    hashes = np.zeros(len(marks) - size + 1, np.uint64)
    for k in range(size):
        hashes = hashes * MULTIPLIER + marks[k:k + len(hashes)]
    return (hashes ^ hashes >> np.uint64(31)) * MULTIPLIER


def runs(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First positions, lengths and keys of the runs of equal keys at positions in a row."""
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (keys[1:] != keys[:-1])))) if len(at) else np.zeros(0, np.int64)
    return at[first], np.diff(np.append(first, len(at))), keys[first].view(np.int64)


def entries(text: str | None, min_words: int = MIN_WORDS, prefix: int = PREFIX) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser positions of a text, as runs, with the hash of the ``prefix`` words there."""
    words = (text or "").split()
    if len(words) < min_words:
        return runs(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    hashes = rolled(np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64), prefix)
    around = min_words - prefix + 1
    chosen = []
    for k in range(0, len(hashes) - around + 1, BLOCK):
        smallest = sliding_window_view(hashes[k:k + BLOCK + around - 1], around).argmin(axis=1)
        chosen.append(k + np.arange(len(smallest)) + smallest)
    chosen = np.unique(np.concatenate(chosen))
    return runs(chosen, hashes[chosen])


def passages(text: str, spots: list[tuple[int, int]], min_words: int = MIN_WORDS,
             prefix: int = PREFIX) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages of ``min_words`` words that hold an entry of ``spots`` (position, length of its run), as runs with their hash."""
    words = text.split()
    at, size = np.array(spots, np.int64).T
    last = len(words) - min_words
    edges = np.zeros(len(words) + 2, np.int64)
    start, end = np.maximum(at - min_words + prefix, 0), np.minimum(at + size - 1, last) + 1
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    chosen = np.flatnonzero(np.cumsum(edges[:last + 1]))
    np.add.at(edges, end, 1)
    np.add.at(edges, end + min_words - 1, -1)
    marks = np.zeros(len(words), np.uint64)
    needed = np.flatnonzero(np.cumsum(edges[:len(words)]))
    marks[needed] = [xxhash.xxh64_intdigest(words[k]) for k in needed]
    return runs(chosen, rolled(marks, min_words)[chosen])


def alike(left: np.ndarray, right: np.ndarray) -> int:
    """How many numbers two arrays have in common at their beginning."""
    length, k, step = min(len(left), len(right)), 0, 64
    while k < length:
        end = min(k + step, length)
        differ = left[k:end] != right[k:end]
        if differ.any():
            return k + int(differ.argmax())
        k, step = end, step * 2
    return length


def extend(words: list[str], others: list[str], seeds: list[tuple[int, int]], min_words: int) -> list[list[int]]:
    """Spans [start, end) of ``words`` equal to ``others`` around the seeds, of ``min_words`` or more, merged."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(others))}
    left = np.array([numbers.get(word, -1) for word in words], np.int32)
    right = np.array([numbers[word] for word in others], np.int32)
    found, reached = [], {}
    for i, j in sorted(seeds):
        if reached.get(i - j, -1) > i:
            continue
        start = i - alike(left[:i][::-1], right[:j][::-1])
        end = reached[i - j] = i + alike(left[i:], right[j:])
        if end - start >= min_words:
            found.append([start, end])
    return union(found)


def union(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching spans merged."""
    merged: list[list[int]] = []
    for start, end in sorted(map(list, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def document_spans(keyed: DataFrame, min_words: int = MIN_WORDS, prefix: int = PREFIX) -> DataFrame:
    """``doc`` and ``spans``, the word ranges that an earlier document has too, of those documents (``id``, ``text``,
    ``doc``: a hash of both) that have any."""
    id_type = keyed.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, doc bigint, at int, n int, key bigint"

    def table(part: pd.DataFrame, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        sizes = [len(f[0]) for f in found]
        at, n, key = (np.concatenate([f[k] for f in found]) for k in range(3))
        return pd.DataFrame({"id": part["id"].repeat(sizes).to_numpy(), "doc": np.repeat(part["doc"].to_numpy(), sizes),
                             "at": at, "n": n, "key": key})

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.iloc[k:k + 1000]
                yield table(part, [entries(text, min_words, prefix) for text in part["text"]])

    def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 100):
                part = batch.iloc[k:k + 100]
                yield table(part, [passages(text, [(s["at"], s["n"]) for s in spots], min_words, prefix)
                                   for text, spots in zip(part["text"], part["spots"], strict=True)])

    array = save(keyed.mapInPandas(suffixes, schema), "suffixes")
    repeated = array.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a <> b").select("key")
    spots = array.join(repeated, "key", "left_semi").groupBy("doc").agg(F.collect_set(F.struct("at", "n")).alias("spots"))
    texts = save(keyed.dropDuplicates(["doc"]).join(spots, "doc"), "texts")
    found = save(texts.select("id", "doc", "text", "spots").mapInPandas(candidates, schema), "passages")
    # Both sides of the join read the same columns, so that the passages are shuffled once.
    found = found.select("key", F.struct("id", "doc", "at", "n").alias("place")).repartition("key")
    firsts = found.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first.doc <> last.doc")
    pairs = found.join(firsts.drop("last"), "key").where(
        ~F.struct("place.id", "place.doc").eqNullSafe(F.struct("first.id", "first.doc")))
    seeds = save(pairs.groupBy(F.col("place.doc").alias("doc"), F.col("first.doc").alias("other")).agg(
        F.collect_list(F.struct(F.col("place.at").alias("i"), F.col("place.n").alias("n"), F.col("first.at").alias("j"))).alias("seeds")),
        "seeds")

    def spread(found: list) -> list[tuple[int, int]]:
        """Seeds so close that their passages cover each run."""
        return [(i, s["j"]) for s in found for i in (*range(s["i"], s["i"] + s["n"] - 1, min_words), s["i"] + s["n"] - 1)]

    @F.pandas_udf("array<array<int>>")
    def matches(text: pd.Series, other: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series([extend(a.split(), b.split(), spread(found), min_words)
                          for a, b, found in zip(text, other, seeds, strict=True)], dtype=object)

    @F.pandas_udf("array<array<int>>")
    def merge(spans: pd.Series) -> pd.Series:
        return spans.map(lambda found: union(found))

    texts = texts.select("doc", "text")
    found = seeds.join(texts, "doc").join(texts.select(F.col("doc").alias("other"), F.col("text").alias("its")), "other").select(
        "doc", matches("text", "its", "seeds").alias("spans")).where("size(spans) > 0")
    return found.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans")).select("doc", merge("spans").alias("spans"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS, prefix: int = PREFIX) -> DataFrame:
    """One row per document: ``id_col``, ``n_words``, ``spans`` (word ranges [start, end) that an earlier
    document has too) and ``n_repeated``, the words in them.

    Documents are ordered by id, then by a hash of their text, so one copy of every
    passage has no span.  Null, empty and short texts have none.  Repeated rows
    (same id and text) count as one document and are treated alike.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    spans = document_spans(keyed, min_words, prefix)
    n_words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda word: word != ""))
    joined = keyed.select("id", "doc", n_words.alias("n_words")).join(spans, "doc", "left")
    return joined.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("spans", F.array().cast("array<array<int>>")).alias("spans"),
    ).withColumn("n_repeated", F.aggregate("spans", F.lit(0), lambda total, s: total + s[1] - s[0]))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more in every document that an earlier one has too."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
