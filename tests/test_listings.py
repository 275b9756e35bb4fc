"""Listing study jobs: reference SQL where SQL states the result, and
numpy cross-checks of the statistics on the same rows."""

import math

import numpy as np
import pytest

from quarry.operators import distributions as dist
from quarry.plans import listings as L
from tests.conftest import assert_same_rows, duck

CASES = [
    (L.area_prepare_job, L.AREA_PREPARE_SQL),
    (L.area_missing_job, L.AREA_MISSING_SQL),
    (L.price_bands_job, L.PRICE_BANDS_SQL),
    (L.compare_numbers_job, L.COMPARE_NUMBERS_SQL),
    (L.csv_export_job, L.CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, odd_dir, which, job, sql):
    base = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, base), duck(base), sql)


def test_math_functions(spark, odd_dir):
    got = L.math_functions_job(spark, odd_dir).drop("accommodates_bin", "accommodates_hex")
    sql = L.MATH_FUNCTIONS_SQL.replace(",\n  ltrim(bin(accommodates), '0') AS accommodates_bin_raw,\n"
                                       "  upper(hex(accommodates)) AS accommodates_hex_raw", "")
    assert_same_rows(got, duck(odd_dir), sql)


def test_statistics_against_numpy(spark, sf_dir):
    vals = L._known_area(spark, sf_dir).select("neighbourhood", "square_meters").toPandas()
    x = vals["square_meters"].to_numpy()
    t = L.area_t_test_job(spark, sf_dir).first()
    assert t.n == len(x)
    assert math.isclose(t.mean, x.mean(), rel_tol=1e-9)
    assert math.isclose(t.sd, x.std(ddof=1), rel_tol=1e-9)
    a = L.area_anova_job(spark, sf_dir).first()
    groups = [g["square_meters"].to_numpy() for _, g in vals.groupby("neighbourhood")]
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    ssb = sum(len(g) * (g.mean() - x.mean()) ** 2 for g in groups)
    assert math.isclose(a.ss_within, ssw, rel_tol=1e-9)
    assert math.isclose(a.ss_between, ssb, rel_tol=1e-9)
    # Kruskal-Wallis with mid-ranks, computed directly.
    order = np.argsort(x, kind="mergesort")
    ranks = np.empty(len(x))
    sx = x[order]
    i = 0
    while i < len(sx):
        j = i
        while j + 1 < len(sx) and sx[j + 1] == sx[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    N = len(x)
    h = 12 / (N * (N + 1)) * sum(ranks[vals["neighbourhood"].to_numpy() == g].sum() ** 2 /
                                 (vals["neighbourhood"] == g).sum() for g in vals["neighbourhood"].unique()) - 3 * (N + 1)
    _, counts = np.unique(x, return_counts=True)
    h /= 1 - (counts ** 3 - counts).sum() / (N ** 3 - N)
    kw = L.area_kruskal_wallis_job(spark, sf_dir).first()
    assert math.isclose(kw.statistic, h, rel_tol=1e-9)


def test_distribution_tables():
    assert math.isclose(dist.t_two_sided_p(2.0, 10), 0.0733880347707, rel_tol=1e-9)
    assert math.isclose(dist.t_quantile(0.975, 10), 2.228138851986, rel_tol=1e-9)
    assert math.isclose(dist.chi2_upper_tail(3.841458820694124, 1), 0.05, rel_tol=1e-8)
    assert math.isclose(dist.qtukey(0.95, 3, 20), 3.577935, rel_tol=1e-5)


def test_complete_linkage_respects_height(spark):
    # Made-up distances: a-b close, c far from both.
    rows = [("a", "b", 0.1), ("a", "c", 0.5), ("b", "c", 0.2)]
    full = rows + [(b, a, d) for a, b, d in rows] + [(x, x, 0.0) for x in "abc"]
    d = spark.createDataFrame(full, "a string, b string, distance double")
    got = {r.item: r.cluster for r in L.complete_linkage(d, 0.3).collect()}
    assert got == {"a": 1, "b": 1, "c": 2}


def test_pca_loadings_are_unit_vectors(spark, sf_dir):
    pca = L.listing_pca_job(spark, sf_dir).toPandas()
    for _, g in pca.groupby("component"):
        assert math.isclose((g["loading"] ** 2).sum(), 1.0, rel_tol=1e-6)
    assert math.isclose(pca.groupby("component")["variance_share"].first().sum(), 1.0, rel_tol=1e-6)


def test_gradient_descent_matches_row_loop(spark, sf_dir):
    rows = L.load_distinct(spark, sf_dir, "listings").select("price", "bedrooms").toPandas().dropna()
    rows = rows[~np.isnan(rows["price"])]
    x, y = rows["bedrooms"].to_numpy(float), rows["price"].to_numpy(float)
    w0 = w1 = 0.0
    for _ in range(100):
        e = w0 + w1 * x - y
        w0, w1 = w0 - 0.01 * 2 * e.mean(), w1 - 0.01 * 2 * (e * x).mean()
    last = L.gradient_descent_job(spark, sf_dir).orderBy("step").collect()[-1]
    assert math.isclose(last.w0, w0, rel_tol=1e-9) and math.isclose(last.w1, w1, rel_tol=1e-9)


def test_silhouette_is_zero_between_equally_near_clusters(spark):
    # x is at no distance from its own cluster and from the other, which are apart by y and z.
    apart = {("x", "y"): 0.0, ("x", "z"): 0.0, ("y", "z"): 0.9}
    distances = spark.createDataFrame([(*pair, d) for (a, b), d in apart.items() for pair in ((a, b), (b, a))], "a string, b string, distance double")
    clusters = spark.createDataFrame([("x", 1), ("y", 1), ("z", 2)], "item string, cluster int")
    found = {r.neighbourhood: (r.a, r.b, r.silhouette) for r in L.silhouette(distances, clusters).collect()}
    assert found == {"x": (0.0, 0.0, 0.0), "y": (0.0, 0.9, 1.0), "z": (None, 0.45, 0.0)}


def test_neighbourhoods_are_clustered_once_for_fit_and_prediction(spark, sf_dir, monkeypatch):
    calls, clusters = [], L.neighbourhood_clusters
    monkeypatch.setattr(L, "neighbourhood_clusters", lambda *given: calls.append(given) or clusters(*given))
    L.area_model_evaluation_job(spark, sf_dir)
    assert len(calls) == 1
