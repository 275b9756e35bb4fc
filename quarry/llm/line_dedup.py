"""Line deduplication: of lines that are equal or nearly so, one stays in the whole collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_lines import Shingles, remove_repeated

#: Character shingles.  Lines of Jaccard similarity 0.8 meet in a band with probability 0.97, those of 0.9 always but for 1 in 10,000.
LINES = Shingles(size=8, words=False, bands=7, rows=4)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingles: Shingles = LINES) -> DataFrame:
    """One row per document: its columns in ``row``, the remaining ``text``, ``n_lines`` and the ``removed`` line numbers."""
    return remove_repeated(docs, shingles, id_col, text_col)


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that occur, or nearly so, in an earlier place."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("row.doc_id", "text", "n_lines", F.size("removed").alias("n_removed"), "removed")
