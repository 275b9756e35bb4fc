"""Sweeps that fit a model once, against the models that each setting would give."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from quarry.operators.forests import by_depth
from quarry.operators.linear import least_squares
from quarry.plans.listings import backward_elimination, correlations


def rows(n=400, seed=1):
    """Made-up rows: y depends on x0, on the sign of x1 and on x2 * x3."""
    pick = np.random.default_rng(seed)
    x = pick.normal(size=(n, 5)).round(3)
    return x, 3 * x[:, 0] + 5 * (x[:, 1] > 0) + x[:, 2] * x[:, 3]


def test_forest_at_full_depth_predicts_as_spark_does(spark):
    x, y = rows(300)
    frame = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, d double, e double, label double")
    data = VectorAssembler(inputCols=list("abcde"), outputCol="features").transform(frame).cache()
    model = RandomForestRegressor(numTrees=10, maxDepth=6, seed=3).fit(data)
    found = model.transform(data).select("prediction", "label", by_depth(model, [0, 3, 6])(F.array(*"abcde")).alias("p")).collect()
    assert [r.p[2] for r in found] == pytest.approx([r.prediction for r in found])
    errors = [np.mean([(r.label - r.p[k]) ** 2 for r in found]) for k in range(3)]
    assert errors[0] > errors[1] > errors[2]


def test_only_the_dependent_term_loses_its_statistics(spark):
    x, y = rows(200)
    x[:, 0] += 1000  # far from zero, as latitudes and years are
    data = [(*map(float, r), float(r[0] - 2 * r[1]), 4.0, float(t)) for r, t in zip(x, y)]
    frame = spark.createDataFrame([*data, (None,) * 7 + (1.0,)], "a double, b double, c double, d double, e double, mix double, one double, y double")
    fit = least_squares(frame, "y", ["one", "a", "b", "mix", "c"])
    design = np.column_stack([np.ones(200), x[:, :3]])
    beta, sse, *_ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sse[0] / 196)
    found = {name: stats for name, *stats in fit["table"]}
    assert found["one"] == found["mix"] == [None] * 4 and fit["coef"]["mix"] == 0
    for name, b, error in zip(["(Intercept)", "a", "b", "c"], beta, errors):
        assert found[name][:2] == pytest.approx([b, error], rel=1e-5)
    assert fit["r2"] == pytest.approx(1 - sse[0] / ((y - y.mean()) ** 2).sum())


def test_without_spare_rows_only_estimates_are_defined(spark):
    frame = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 1.0, 3.0)], "a double, b double, y double")
    assert least_squares(frame, "y", ["a", "b"])["table"] == [
        ("(Intercept)", pytest.approx(-1), None, None, None), ("a", pytest.approx(2), None, None, None), ("b", None, None, None, None)]
    assert least_squares(frame.limit(0), "y", ["a"])["n"] == 0


def test_elimination_drops_undefined_then_weak_terms(spark):
    x, _ = rows(300)
    noise = np.random.default_rng(9).normal(size=300) * 0.1
    data = [(*map(float, r[:3]), float(2 * r[0]), 1 + k % 3, float(4 * r[0] + (k % 3 == 2) + e)) for k, (r, e) in enumerate(zip(x, noise))]
    frame = spark.createDataFrame(data, "a double, b double, c double, twice double, cluster int, square_meters double")
    fit, fits = backward_elimination(frame, ["a", "b", "c", "twice", "cluster"], alpha=1e-6)
    assert [name for name, *_ in fit["table"]] == ["(Intercept)", "a", "cluster2", "cluster3"] and fits == 4


def test_correlations_equal_pandas_on_gaps_and_large_values(spark):
    import pandas as pd
    x, _ = rows(300)
    x[:, 1] = x[:, 0] * 2 + 1e6
    x[::3, 2] = np.nan
    frame = pd.DataFrame(x, columns=list("cabde")).assign(flat=7.1, k=1)
    expected = frame.drop(columns="k").corr()
    data = spark.createDataFrame([tuple(None if v != v and i % 2 else float(v) for v in r) for i, r in enumerate(frame.to_numpy())],
                                 [*frame.columns]).repartition(5)
    found = {(r.a, r.b): r for r in correlations(data, [*frame.columns][:-1]).collect()}
    assert len(found) == 15
    for (a, b), row in found.items():
        assert a < b and row.n == frame[[a, b]].dropna().shape[0]
        wanted = None if "flat" in (a, b) else pytest.approx(expected.loc[a, b], abs=1e-9)
        assert row.r == wanted, (a, b)
        assert row.high == ((a, b) == ("a", "c"))
