"""A text collection from raw documents to tokens.

Toxic documents go first; then repeated lines, near copies of documents and
benchmark passages are removed, and what is left is encoded.  Each stage reads
what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, line_dedup, sentencepiece_transducer, simhash, toxicity
from quarry.llm.components import save


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    scored = toxicity.fitted_scorer(spark, sf_dir)(docs.select(row.alias("row"), "text"), "text")
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("row.*")


def _with_text(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``row`` with ``text``, and ``n_chars`` where there is one, brought up to date."""
    updated = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*(updated.get(name, F.col(f"row.`{name}`")).alias(name) for name in columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each line of the collection kept once; a document may end up empty."""
    return _with_text(line_dedup.remove_repeated_lines(docs), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return simhash.keep_one(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the words that repeat a passage of the benchmark."""
    return _with_text(decontamination.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to."""
    return sentencepiece_transducer.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written as Parquet before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
