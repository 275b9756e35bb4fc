"""Toxicity by compression distance.

Two zstandard dictionaries are learned from labelled documents: one of ordinary
words, and one that also has the words typical of toxic documents.  Each text is
cut into short windows, and every window is compressed with both.  A window that
gets shorter only with the toxic dictionary repeats toxic wording.  A logistic
regression over these savings turns them into a calibrated score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import save
from quarry.llm.expressions import split_words

#: A document is called toxic from this score on.
THRESHOLD = 0.7
#: Labelled documents of each class that a model is fitted on, at most.
MAX_TRAINING_DOCS = 8000
#: Words in the ordinary dictionary and in the toxic one on top of it, at most.
ORDINARY_WORDS, TOXIC_WORDS = 14000, 1200
ORDINARY_BYTES, TOXIC_BYTES = 100_000, 8_000
#: Character sequences count as toxic from this likelihood ratio on.
MIN_RATIO = 30.0
SEQUENCE = 5
WINDOW_BYTES = 96
SAVINGS = range(1, 8)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor without frame overhead that searches the whole dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=18, hash_log=17, search_log=6, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    data = zstandard.ZstdCompressionDict(dictionary or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=parameters)


def savings(ordinary: bytes, toxic: bytes) -> Callable[[Column], Column]:
    """A column function: how much shorter windows get with the toxic dictionary."""
    # Up to a space, or in a longer run without one up to the end of a character.
    cut = re.compile(rb"(?s).{1,%d}(?= )|.{%d,%d}(?![\x80-\xBF])" % (WINDOW_BYTES, WINDOW_BYTES - 3, WINDOW_BYTES))

    @F.pandas_udf("array<double>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        plain, marked = _compressor(ordinary), _compressor(toxic + ordinary)

        def describe(text: str | None) -> list[float]:
            words = (text or "").lower().encode("utf-8", "replace").split()
            windows = cut.findall(b" " + b" ".join(words) + b" ")
            saved = np.array([len(plain.compress(w)) - len(marked.compress(w)) for w in windows] or [0])
            counts = np.array([(saved >= k).sum() for k in SAVINGS])
            best = np.sort(np.concatenate((saved, [0, 0, 0])))[::-1][:3]
            return [*np.log1p(counts), *np.sqrt(counts[[1, 2, 4]] / len(saved)), *best.astype(float),
                    float(np.log1p(len(windows)))]

        for texts in batches:
            yield texts.map(describe) if len(texts) else pd.Series([], dtype=object)

    return of


def _learn_dictionaries(training: DataFrame) -> tuple[bytes, bytes]:
    """The words for both dictionaries, most frequent last; training has ``words`` and ``toxic``."""
    is_toxic = F.col("toxic").cast("long")
    words = save(training.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.sum(is_toxic).alias("t"), F.sum(1 - is_toxic).alias("o")), "words")
    total = words.agg(F.sum("t"), F.sum("o")).first()
    if not total[0] or not total[1]:
        return b"", b""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    sequences = words.where(F.length("word") <= 40).select(
        "word", "t", "o", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.length("word") + 3 - SEQUENCE, F.lit(1))),
                                                lambda i: F.substring(padded, i, F.lit(SEQUENCE)))).alias("part"))
    counts = sequences.groupBy("part").agg(F.sum("t").alias("t"), F.sum("o").alias("o"))
    expected = (F.col("t") + F.col("o")) * total[0] / (total[0] + total[1])
    rest = F.col("t") + F.col("o") - expected
    ratio = 2 * (F.col("t") * F.log(F.col("t") / expected)
                 + F.when(F.col("o") > 0, F.col("o") * F.log(F.col("o") / rest)).otherwise(0.0))
    typical = counts.where((F.col("t") * total[1] > 5 * F.col("o") * total[0]) & (ratio >= MIN_RATIO)).select("part")
    toxic = sequences.join(typical, "part", "left_semi").select("word", "t", "o").distinct().where("t > o")

    def dictionary(chosen: DataFrame, by: str, limit: int, size: int) -> bytes:
        rows = chosen.where(F.col(by) > 0).orderBy(F.desc(by), "word").limit(limit).collect()
        return b"".join(f" {row.word} ".encode() for row in reversed(rows))[-size:]

    return (dictionary(words, "o", ORDINARY_WORDS, ORDINARY_BYTES), dictionary(toxic, "t", TOXIC_WORDS, TOXIC_BYTES))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        max_docs: int = MAX_TRAINING_DOCS) -> Callable[[DataFrame, str], DataFrame]:
    """Learn to score texts; returns a function that adds ``toxicity`` to a table with a text column.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1).  Of each class at most
    ``max_docs`` documents are used, chosen by a hash of their id.  Unlabelled
    rows and null ids are ignored; with one class only, every text gets that
    class's label (0 without any label).
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1)).groupBy(id_col).agg(
        F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64(id_col), id_col).limit(max_docs) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # two numbers for at most 2 * max_docs rows
    training = save(docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col).select(
        "text", "toxic", split_words(F.lower("text")).alias("words")), "training")
    classes = [row[0] for row in training.select("toxic").distinct().collect()]
    if len(classes) < 2:
        constant = float(classes[0]) if classes else 0.0
        return lambda table, text: table.withColumn("toxicity", F.lit(constant))
    measure = savings(*_learn_dictionaries(training))
    rows = save(training.select("toxic", measure(F.col("text")).alias("saved")), "savings")
    model = LogisticRegression(featuresCol="features", labelCol="toxic", regParam=0.001, maxIter=50).fit(
        rows.select("toxic", array_to_vector("saved").alias("features")))
    weights, bias = [float(w) for w in model.coefficients], float(model.intercept)

    def score(table: DataFrame, text: str = "text") -> DataFrame:
        logit = F.aggregate(F.zip_with(measure(F.col(text)), F.array(*map(F.lit, weights)), lambda x, w: x * w),
                            F.lit(bias), lambda total, x: total + x)
        return table.withColumn("toxicity", 1 / (1 + F.exp(-logit)))

    return score


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learned from, a third of all, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fitted_scorer(spark: SparkSession, sf_dir: str) -> Callable[[DataFrame, str], DataFrame]:
    """A scorer learned from the labelled documents of a folder that aren't held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return fit(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return fitted_scorer(spark, sf_dir)(docs, "text").select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
