"""Ordinary least squares from cross-products computed by Spark.

One aggregation finds the means, a second the cross-products of the centred columns and a
third the squared residuals.  Only these small matrices leave the executors, so the fit
scales with the number of rows at a fixed number of terms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import distributions as dist

#: A column whose share of variance outside the earlier ones is below this depends on them.
DEPENDENT = 1e-9


def independent_columns(products: np.ndarray, means: np.ndarray, n: int) -> list[int]:
    """Positions of the columns that do not depend linearly on a constant and the columns
    before them, given the cross-products of the centred columns."""
    kept: list[int] = []
    spread = np.diag(products)
    for j in range(len(products)):
        if spread[j] <= n * (1e-12 * abs(means[j])) ** 2:
            continue
        scale = np.sqrt(spread[[*kept, j]])
        part = products[np.ix_([*kept, j], [*kept, j])] / np.outer(scale, scale)
        explained = part[-1, :-1] @ np.linalg.solve(part[:-1, :-1], part[:-1, -1]) if kept else 0.0
        if 1 - explained > DEPENDENT:
            kept.append(j)
    return kept


def least_squares(df: DataFrame, y: str, terms: Sequence[str]) -> dict:
    """Fit y = b0 + sum(b_j x_j) over rows complete in y and ``terms``.

    Returns names (intercept first as '(Intercept)'), estimates, standard errors, t values,
    two-sided p-values, n, r2 and adjusted r2.  A term that depends linearly on the intercept
    and earlier terms has NULL statistics and no part in predictions; the others keep theirs.
    Without residual degrees of freedom only the estimates are defined.
    """
    rows = df.select(F.col(y).cast("double").alias("_y"), *[F.col(t).cast("double").alias(t) for t in terms]).dropna()
    k = len(terms)
    n, y_mean, *means = rows.agg(F.count("*"), F.avg("_y"), *[F.avg(t) for t in terms]).first()
    if not n:
        table = [(name, None, None, None, None) for name in ["(Intercept)", *terms]]
        return {"table": table, "n": 0, "r2": None, "r2adj": None, "coef": {name: 0.0 for name, *_ in table}}
    x = [F.col(t) - F.lit(m) for t, m in zip(terms, means)]
    centred = F.col("_y") - F.lit(y_mean)
    sst, *sums = rows.agg(F.sum(centred * centred), *[F.sum(a * centred) for a in x],
                          *[F.sum(x[i] * x[j]) for i in range(k) for j in range(i, k)]).first()
    with_y, products, means = np.array(sums[:k], float), np.zeros((k, k)), np.array(means, float)
    products[np.triu_indices(k)] = sums[k:]
    products += np.triu(products, 1).T

    kept = independent_columns(products, means, n)
    inverse = np.linalg.inv(products[np.ix_(kept, kept)])
    slopes = inverse @ with_y[kept]
    estimates = {"(Intercept)": float(y_mean - slopes @ means[kept])} | {terms[j]: float(b) for j, b in zip(kept, slopes)}
    fitted = sum((F.lit(estimates[terms[j]]) * F.col(terms[j]) for j in kept), F.lit(estimates["(Intercept)"]))
    sse = rows.agg(F.sum((F.col("_y") - fitted) ** 2)).first()[0]
    dof = n - len(estimates)
    spread = [1 / n + means[kept] @ inverse @ means[kept], *np.diag(inverse)]

    table = []
    errors = {name: math.sqrt(max(s, 0.0) * sse / dof) for name, s in zip(estimates, spread)} if dof > 0 else {}
    for name in ["(Intercept)", *terms]:
        error = errors.get(name)
        t = estimates[name] / error if error else None
        table.append((name, estimates.get(name), error, t, None if t is None else dist.t_two_sided_p(t, dof)))
    r2 = 1 - sse / sst if sst > 0 else None
    return {"table": table, "n": n, "r2": r2, "r2adj": 1 - (1 - r2) * (n - 1) / dof if dof > 0 and r2 is not None else None,
            "coef": {name: estimates.get(name, 0.0) for name in ["(Intercept)", *terms]}}
