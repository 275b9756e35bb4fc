"""Matrix summaries of vector tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_matrix(vectors: DataFrame, col: str) -> DataFrame:
    """X^T X of the rows of an array column as a long table (i, j, value).

    Every partition adds up its own d x d block with numpy; Spark then sums
    the blocks per cell, so only d^2 numbers per partition are shuffled.
    Rows of the wrong length or with NULLs raise an error.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            if pdf.empty:
                continue
            if pdf[col].isna().any():
                raise ValueError("NULL vector in the matrix")
            lens = pdf[col].map(len)
            if lens.nunique() != 1 or (acc is not None and lens.iloc[0] != acc.shape[0]):
                raise ValueError("vectors of different lengths in the matrix")
            x = np.vstack(pdf[col].to_numpy()).astype(float)
            if np.isnan(x).any():
                raise ValueError("NULL element in the matrix")
            g = x.T @ x
            acc = g if acc is None else acc + g
        if acc is not None:
            d = acc.shape[0]
            ii, jj = np.indices((d, d))
            yield pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "value": acc.ravel(), "d": d})

    parts = vectors.select(col).mapInPandas(partial, "i int, j int, value double, d int")
    g = parts.groupBy("i", "j").agg(F.sum("value").alias("value"), F.min("d").alias("dmin"),
                                    F.max("d").alias("dmax"))
    # The check is part of the value: Spark would remove a check whose column nobody reads.
    return g.select("i", "j", F.when(F.col("dmin") == F.col("dmax"), F.col("value")).otherwise(
        F.raise_error(F.lit("vectors of different lengths in the matrix")).cast("double")).alias("value"))


def low_rank_summary(vectors: DataFrame, col: str, k: int = 8) -> DataFrame:
    """Singular values of the matrix of ``col`` (eigenvalues of its Gram
    matrix), cumulative energy and rank-i reconstruction error for i <= k.
    The d x d Gram table is decomposed in one small task."""
    gram = gram_matrix(vectors, col).repartition(1)

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = pd.concat(list(batches))
        if cells.empty:
            return
        d = int(cells[["i", "j"]].max().max()) + 1
        g = np.zeros((d, d))
        g[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["value"].to_numpy()
        ev = np.clip(np.sort(np.linalg.eigvalsh(g))[::-1], 0.0, None)
        total = ev.sum()
        rows = []
        for i in range(min(k, d)):
            energy = ev[: i + 1].sum() / total if total > 0 else float("nan")
            rest = ev[i + 1:].sum()
            rows.append((i + 1, float(np.sqrt(ev[i])), float(energy),
                         float(np.sqrt(rest / total)) if total > 0 else float("nan")))
        yield pd.DataFrame(rows, columns=["component", "singular_value", "energy", "rel_error"])

    return gram.mapInPandas(decompose, "component int, singular_value double, energy double, rel_error double")
