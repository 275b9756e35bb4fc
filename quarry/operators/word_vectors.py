"""Word vectors by skip-gram with negative sampling, trained on counted pairs of words.

The loss of a skip-gram model is a sum over pairs of near words, so equal pairs are counted
once, by Spark, and every pass takes each different pair with its count.  A pass then grows
with the pairs that a language has, not with the texts.  Counts are the same in both
directions: a pass first improves the vectors of all words while those of their contexts
stay, then the other way round.  Each task improves its own words from all of their pairs,
so the result does not depend on the number of tasks.

The vectors of the vocabulary are shared with every worker, as in Spark's own Word2Vec.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Words drawn in each half pass, in proportion to their counts, to tell real pairs from chance.
DRAWN = 2000
#: Words compared with the drawn ones together, to bound memory.
WORDS_AT_ONCE = 1000


def near_pairs(texts: DataFrame, words: list[str], window: int) -> DataFrame:
    """(``word``, ``context``, ``count``) of the positions in ``words`` of all near words in column ``text``.

    Other words are left out first.  At distance d a pair counts (window + 1 - d) / window,
    its chance under the random windows of skip-gram."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n = pd.Index(shared.value), len(shared.value)
        for batch in batches:
            tokens = batch["text"].dropna().reset_index(drop=True).str.split(" ").explode()
            at = known.get_indexer(tokens)
            text, at = tokens.index.to_numpy()[at >= 0], at[at >= 0].astype(np.int64)
            keys, weights = [np.zeros(0, np.int64)], [np.zeros(0)]
            for distance in range(1, window + 1):
                same = text[distance:] == text[:-distance]
                a, b = at[:-distance][same], at[distance:][same]
                keys += [a * n + b, b * n + a]
                weights.append(np.full(2 * len(a), (window + 1 - distance) / window))
            found, place = np.unique(np.concatenate(keys), return_inverse=True)
            yield pd.DataFrame({"word": found // n, "context": found % n, "count": np.bincount(place, np.concatenate(weights), len(found))})

    return texts.select("text").mapInPandas(counted, "word int, context int, count double").groupBy("word", "context").agg(
        F.sum("count").alias("count"))


def improved(own: np.ndarray, others: np.ndarray, share: np.ndarray, drawn: np.ndarray, pairs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``pairs`` and their vectors after one gradient step, whose length never overshoots.

    Pairs by chance are as many as the real ones.  Their mean pull at inner product 0 is
    exact; only what differs from it is taken from the ``drawn`` words."""
    pairs = pairs.sort_values(["word", "context"])
    context, count = pairs["context"].to_numpy(), pairs["count"].to_numpy(np.float32)
    words, first = np.unique(pairs["word"].to_numpy(), return_index=True)
    vectors, lengths = own[words], (others ** 2).sum(1)
    total = np.add.reduceat(count, first)[:, None]
    curve = np.add.reduceat(count * lengths[context], first)[:, None] + total * (share @ lengths)
    pull = np.zeros_like(vectors)
    for k, some in enumerate(map(slice, first, np.append(first[1:], len(count)))):
        near = others[context[some]]
        pull[k] = count[some] * (1 - np.tanh(near @ vectors[k] / 2)) / 2 @ near
    noise, mean = others[drawn], share @ others
    for k in range(0, len(words), WORDS_AT_ONCE):
        some = slice(k, k + WORDS_AT_ONCE)
        pull[some] -= total[some] * (mean + np.tanh(vectors[some] @ noise.T / 2) @ noise / len(drawn)) / 2
    return words, (vectors + 4 * pull / curve).astype(np.float32)


def fit_word_vectors(texts: DataFrame, size: int, window: int, min_count: int, passes: int, seed: int) -> DataFrame:
    """``word``, ``count`` and ``vector`` of every word that occurs ``min_count`` times or more
    in column ``text``, whose words are split by single spaces."""
    spark = texts.sparkSession
    found = texts.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").agg(F.count("*").alias("count")).where(
        F.col("count") >= min_count).orderBy(F.desc("count"), "word").collect()
    pick = np.random.default_rng(seed)
    vectors, contexts = ((pick.random((len(found), size), np.float32) - np.float32(0.5)) / np.float32(size) for _ in range(2))
    pairs = cut_lineage(near_pairs(texts, [r.word for r in found], window).repartition("word"))
    totals = np.zeros(len(found))
    for row in pairs.groupBy("word").agg(F.sum("count").alias("count")).collect():
        totals[row.word] = row["count"]

    def step(own: np.ndarray, others: np.ndarray) -> None:
        share = (totals / totals.sum()).astype(np.float32)
        shared = spark.sparkContext.broadcast((own, others, share, pick.choice(len(own), DRAWN, p=totals / totals.sum())))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [batch for batch in batches if len(batch)]
            if parts:
                words, better = improved(*shared.value, pd.concat(parts))
                yield pd.DataFrame({"words": [words.astype(np.int32).tobytes()], "vectors": [better.tobytes()]})

        for row in pairs.mapInPandas(run, "words binary, vectors binary").collect():
            own[np.frombuffer(row.words, np.int32)] = np.frombuffer(row.vectors, np.float32).reshape(-1, size)
        shared.destroy()

    for _ in range(passes if totals.any() else 0):
        step(vectors, contexts)
        step(contexts, vectors)
    trained = spark.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<float>")
    def vector(places: pd.Series) -> pd.Series:
        return pd.Series(list(trained.value[places]), dtype=object)

    rows = spark.createDataFrame([(k, r.word, r["count"]) for k, r in enumerate(found)], "place int, word string, count long")
    return rows.select("word", "count", vector("place").alias("vector"))
