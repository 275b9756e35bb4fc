"""Short-stay listing study: floor-area statistics, neighbourhood clusters,
an area model, principal components and column profiles.

The floor-area study keeps whole homes of one city, converts square feet to
square metres, blanks implausible areas, tests whether area differs between
neighbourhoods, clusters neighbourhoods by their pairwise Tukey p-values,
fits a least-squares area model and uses it to fill the missing areas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import stats
from quarry.operators.linear import least_squares
from quarry.operators.ranking import exact_quantiles, with_positions
from quarry.session import cut_lineage, new_work_path
from quarry.sources.schemas import LISTINGS
from quarry.sources.tables import load, load_distinct

SQFT_TO_SQM = 0.092903
WHOLE_HOME = "Entire home/apt"
AREA_COLUMNS = [
    "accommodates", "bathrooms", "bedrooms", "beds", "price", "guests_included", "extra_people",
    "review_scores_rating", "latitude", "longitude",
]
ID_COLUMNS = ("listing_id", "host_id")
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ID_COLUMNS) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def present(c: str | Column) -> Column:
    """The value as double, with NaN read as missing."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("double")
    return F.when(~F.isnan(d), d)


# ------------------------------------------------------- area preparation


def area_candidates(listings: DataFrame, city: str = "Marvena") -> DataFrame:
    """Whole homes of ``city`` with a neighbourhood, and their area in m2."""
    rows = listings.where(
        (F.col("city") == city) & (F.col("room_type") == WHOLE_HOME)
        & F.col("neighbourhood").isNotNull() & (F.col("neighbourhood") != ""))
    return rows.withColumn("square_meters", F.col("square_feet") * SQFT_TO_SQM)


def area_prepare(listings: DataFrame, city: str = "Marvena") -> DataFrame:
    """Blank areas of 0 or below 20 m2 and drop neighbourhoods with no known area."""
    rows = area_candidates(listings, city)
    sm = F.col("square_meters")
    rows = rows.withColumn("square_meters", F.when(sm >= 20, sm))
    known = rows.groupBy("neighbourhood").agg(F.count("square_meters").alias("_k")).where(F.col("_k") > 0)
    rows = rows.join(known.select("neighbourhood"), ["neighbourhood"], "left_semi")
    return rows.select("listing_id", "neighbourhood", *AREA_COLUMNS, "square_meters")


def area_prepare_job(spark: SparkSession, base_dir: str, city: str = "Marvena") -> DataFrame:
    return area_prepare(load_distinct(spark, base_dir, "listings"), city)


def area_missing(listings: DataFrame, city: str = "Marvena") -> DataFrame:
    rows = area_candidates(listings, city)
    sm = F.col("square_meters")
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        (100.0 * F.count_if(sm.isNull()) / F.count(F.lit(1))).alias("missing_pct"),
        F.try_divide(100.0 * F.count_if(sm == 0), F.count(sm).cast("double")).alias("zero_pct"))


def area_missing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_missing(load_distinct(spark, base_dir, "listings"))


def _known_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return area_prepare_job(spark, base_dir).where(F.col("square_meters").isNotNull())


def area_t_test_job(spark: SparkSession, base_dir: str, mu: float = 0.0) -> DataFrame:
    return stats.one_sample_t(_known_area(spark, base_dir), "square_meters", mu)


def area_kruskal_wallis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.kruskal_wallis(_known_area(spark, base_dir), "square_meters", "neighbourhood")


def area_anova_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.anova_oneway(_known_area(spark, base_dir), "square_meters", "neighbourhood")


def tukey_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.tukey_pairs(_known_area(spark, base_dir), "square_meters", "neighbourhood")


# ------------------------------------------------- neighbourhood clusters


def similarity(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Symmetric long similarity matrix from Tukey p-values, diagonal 1."""
    sim = F.round(F.col("p_adj"), 4)
    half = pairs.select("a", "b", sim.alias("similarity"))
    mirror = half.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity")
    diag = groups.select(F.col("g").alias("a"), F.col("g").alias("b"), F.lit(1.0).alias("similarity"))
    out = half.unionByName(mirror).unionByName(diag)
    return out.withColumn("distance", 1 - F.col("similarity"))


def similarity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    known = _known_area(spark, base_dir)
    pairs = stats.tukey_pairs(known, "square_meters", "neighbourhood")
    groups = known.select(F.col("neighbourhood").alias("g")).distinct()
    return similarity(pairs, groups)


def complete_linkage(distances: DataFrame, height: float = 0.3) -> DataFrame:
    """Complete-linkage clusters of the items of a long distance table.

    Rounds run on the table of cluster pairs (one row per pair of current
    clusters): the closest pair within ``height`` is merged (ties: the pair
    whose smallest member names come first), the merged cluster's distance to
    every other is the greater of the two, and lineage is cut each round.
    Each cluster is named by its smallest member, so merging (c1, c2) with
    c1 < c2 renames c2 to c1.  Returns (item, cluster) with clusters numbered
    1.. in the order of their smallest member.
    """
    items = distances.select(F.col("a").alias("item")).union(distances.select(F.col("b").alias("item"))).distinct()
    members = cut_lineage(items.select("item", F.col("item").alias("c")))
    pairs = cut_lineage(distances.where(F.col("a") < F.col("b")).select(
        F.col("a").alias("c1"), F.col("b").alias("c2"), F.col("distance").alias("d")))
    while True:
        best = pairs.where(F.col("d") <= height).orderBy("d", "c1", "c2").limit(1).collect()
        if not best:
            break
        c1, c2 = best[0]["c1"], best[0]["c2"]

        def rename(c: str) -> Column:
            return F.when(F.col(c) == c2, F.lit(c1)).otherwise(F.col(c))

        members = cut_lineage(members.select("item", rename("c").alias("c")))
        moved = pairs.where(~((F.col("c1") == c1) & (F.col("c2") == c2))).select(
            rename("c1").alias("x"), rename("c2").alias("y"), "d")
        pairs = cut_lineage(moved.groupBy(
            F.least("x", "y").alias("c1"), F.greatest("x", "y").alias("c2")).agg(F.max("d").alias("d")))
    numbered = with_positions(members.select("c").distinct(), ["c"], out="cluster")
    return members.join(numbered, ["c"]).select("item", F.col("cluster").cast("int").alias("cluster"))


def neighbourhood_clusters(spark: SparkSession, base_dir: str, height: float = 0.3) -> DataFrame:
    """(neighbourhood, cluster) for every neighbourhood of the area study."""
    return complete_linkage(similarity_job(spark, base_dir), height).select(
        F.col("item").alias("neighbourhood"), "cluster")


def clusters_job(spark: SparkSession, base_dir: str, height: float = 0.3) -> DataFrame:
    prepared = area_prepare_job(spark, base_dir)
    cl = neighbourhood_clusters(spark, base_dir, height)
    return prepared.join(cl, ["neighbourhood"], "left").select("listing_id", "neighbourhood", "cluster")


def silhouette(distances: DataFrame, clusters: DataFrame) -> DataFrame:
    """Silhouette width of each item from given distances."""
    ca = clusters.select(F.col("item").alias("a"), F.col("cluster").alias("ca"))
    cb = clusters.select(F.col("item").alias("b"), F.col("cluster").alias("cb"))
    d = distances.where(F.col("a") != F.col("b")).join(ca, ["a"]).join(cb, ["b"])
    per = d.groupBy("a", "ca", "cb").agg(F.avg("distance").alias("m"))
    agg = per.groupBy("a", "ca").agg(
        F.max(F.when(F.col("cb") == F.col("ca"), F.col("m"))).alias("a_val"),
        F.min(F.when(F.col("cb") != F.col("ca"), F.col("m"))).alias("b_val"))
    n_clusters = clusters.agg(F.count_distinct("cluster").alias("_nc"))
    out = ca.join(agg, ["a", "ca"], "left").join(n_clusters, how="inner", on=F.lit(True))
    a, b = F.col("a_val"), F.col("b_val")
    sil = (F.when(F.col("_nc") < 2, F.lit(None))
           .when(a.isNull() | (a == b), F.lit(0.0))
           .otherwise((b - a) / F.greatest(a, b)))
    return out.select(
        F.col("a").alias("neighbourhood"), F.col("ca").alias("cluster"), a.alias("a"),
        F.when(F.col("_nc") >= 2, b).alias("b"), sil.cast("double").alias("silhouette"))


def silhouette_job(spark: SparkSession, base_dir: str, height: float = 0.3) -> DataFrame:
    dist = similarity_job(spark, base_dir)
    cl = complete_linkage(dist, height)
    return silhouette(dist, cl)


# --------------------------------------------------------- the area model


def _with_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared = area_prepare_job(spark, base_dir)
    return prepared.join(neighbourhood_clusters(spark, base_dir), ["neighbourhood"], "left")


def _is_train(c: str = "listing_id") -> Column:
    return (F.col(c) % 10) < 7


def _fit_ols(rows: DataFrame, terms: list[str], clusters: list[int]) -> dict:
    """Least squares of square_meters on ``terms`` plus cluster indicators
    (against cluster 1).  The coefficient table lists the intercept first."""
    design = rows
    names = list(terms)
    for c in clusters:
        design = design.withColumn(f"cluster{c}", (F.col("cluster") == c).cast("double"))
        names.append(f"cluster{c}")
    return least_squares(design, "square_meters", names)


def _cluster_levels(rows: DataFrame) -> list[int]:
    # Cluster labels present in the fitting rows; bounded by the number of
    # neighbourhoods, so collecting them to name the indicator terms is small.
    return sorted(r[0] for r in rows.select("cluster").distinct().collect() if r[0] is not None)


def fit_area_model(spark: SparkSession, base_dir: str) -> tuple[dict, DataFrame]:
    """The fitted floor-area model, and all prepared listings with their cluster."""
    rows = cut_lineage(_with_clusters(spark, base_dir))
    train = rows.where(_is_train() & F.col("square_meters").isNotNull() & F.col("bathrooms").isNotNull()
                       & F.col("bedrooms").isNotNull())
    levels = [c for c in _cluster_levels(train) if c != 1]
    return _fit_ols(train, ["bathrooms", "bedrooms"], levels), rows


def _coefficient_frame(spark: SparkSession, fit: dict, extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    rows = [(n, e, s, t, p, fit["n"], fit["r2"], *extra.values()) for n, e, s, t, p in fit["table"]]
    schema = ("term string, estimate double, std_error double, t_value double, p_value double, "
              "n long, r_squared double")
    for k, v in extra.items():
        schema += f", {k} {'int' if isinstance(v, int) else 'double'}"
    return spark.createDataFrame(rows, schema)


def area_ols_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    fit, _ = fit_area_model(spark, base_dir)
    return _coefficient_frame(spark, fit, {"adj_r_squared": fit["r2adj"]})


BACKWARD_TERMS = AREA_COLUMNS + ["cluster"]


def backward_elimination(base: DataFrame, terms: Sequence[str], alpha: float = 0.05) -> tuple[dict, int]:
    """Refit square_meters and drop the least significant of ``terms`` until every
    p-value is at most ``alpha``; returns the last fit and the number of fits.

    ``cluster`` counts by its best indicator.  A term without a p-value ranks above
    all others, and of equals the later one is dropped."""
    terms, rounds = list(terms), 0
    while True:
        numeric = [t for t in terms if t != "cluster"]
        rows = base.dropna(subset=["square_meters", *terms])
        levels = [c for c in _cluster_levels(rows) if c != 1] if "cluster" in terms else []
        fit, rounds = _fit_ols(rows, numeric, levels), rounds + 1
        p = {name: value for name, *_, value in fit["table"]}
        if "cluster" in terms:
            p["cluster"] = min((p[f"cluster{c}"] for c in levels if p[f"cluster{c}"] is not None), default=None)
        ranked = [(math.inf if p[t] is None else p[t], i) for i, t in enumerate(terms)]
        if not ranked or max(ranked)[0] <= alpha:
            return fit, rounds
        del terms[max(ranked)[1]]


def area_ols_backward_job(spark: SparkSession, base_dir: str, alpha: float = 0.05) -> DataFrame:
    """Backward elimination of the floor-area predictors on the training listings."""
    base = cut_lineage(_with_clusters(spark, base_dir).where(_is_train() & F.col("square_meters").isNotNull()))
    fit, rounds = backward_elimination(base, BACKWARD_TERMS, alpha)
    return _coefficient_frame(spark, fit, {"rounds": rounds})


def _prediction(fit: dict) -> Column:
    coef = fit["coef"]
    cl = F.col("cluster")
    cluster_term = F.when(cl == 1, F.lit(0.0))
    for name, value in coef.items():
        if name.startswith("cluster"):
            cluster_term = cluster_term.when(cl == int(name[len("cluster"):]), F.lit(value))
    return (F.lit(coef["(Intercept)"]) + F.lit(coef["bathrooms"]) * F.col("bathrooms")
            + F.lit(coef["bedrooms"]) * F.col("bedrooms") + cluster_term)


def area_unit_effect_job(spark: SparkSession, base_dir: str, bathrooms: float = 1, bedrooms: float = 3,
                         cluster: int = 1) -> DataFrame:
    """What one more bathroom or bedroom adds to the predicted area of a flat;
    unknown when the training rows do not determine every coefficient."""
    fit, _ = fit_area_model(spark, base_dir)
    known = all(estimate is not None for _, estimate, *_ in fit["table"])
    flat = spark.createDataFrame([("bathrooms",), ("bedrooms",)], "predictor string").withColumns(
        {"bathrooms": F.lit(float(bathrooms)), "bedrooms": F.lit(float(bedrooms)), "cluster": F.lit(cluster)})
    area = F.when(F.lit(known), _prediction(fit))
    larger = flat.withColumn("base_area", area).withColumns(
        {name: F.col(name) + (F.col("predictor") == name).cast("int") for name in ("bathrooms", "bedrooms")})
    return larger.select("predictor", "base_area", area.alias("area_plus_one"), (area - F.col("base_area")).alias("effect"))


def area_impute_job(spark: SparkSession, base_dir: str) -> DataFrame:
    fit, rows = fit_area_model(spark, base_dir)
    rows = rows.withColumn("predicted", _prediction(fit))
    sm = F.col("square_meters")
    return rows.select(
        "listing_id", "cluster", "square_meters", "predicted",
        F.coalesce(sm, F.col("predicted")).alias("square_meters_filled"),
        (sm.isNull() & F.col("predicted").isNotNull()).alias("imputed"))


def regression_scores(df: DataFrame, keys: Sequence[str], y: str = "y", p: str = "p") -> DataFrame:
    """n, MSE, RMSE, MAE, R2 (1 - SSE/SST) and squared correlation per group."""
    e = F.col(y) - F.col(p)
    g = df.where(F.col(y).isNotNull() & F.col(p).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.regr_syy(F.col(y), F.col(p)).alias("_sst"),
        F.regr_sxx(F.col(y), F.col(p)).alias("_spp"),
        F.regr_sxy(F.col(y), F.col(p)).alias("_syp"))
    r2c = F.when((F.col("_sst") > 0) & (F.col("_spp") > 0),
                 F.col("_syp") ** 2 / (F.col("_sst") * F.col("_spp")))
    return g.select(*keys, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    # Rounded at 1e-12 so a constant prediction at the mean scores 0.
                    F.round(F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")), 12).alias("r2"),
                    r2c.alias("r2_cor"))


def area_model_evaluation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    fit, rows = fit_area_model(spark, base_dir)
    rows = rows.withColumn("p", _prediction(fit)).select(
        F.when(_is_train(), "train").otherwise("test").alias("split"),
        F.col("square_meters").alias("y"), "p")
    return regression_scores(rows, ["split"]).select("split", "n", "rmse", "mae", "r2", "r2_cor")


# ------------------------------------------------------------------- PCA

PCA_FEATURES = AREA_COLUMNS + ["square_meters_filled"]


def _pca_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    imp = area_impute_job(spark, base_dir).select("listing_id", "square_meters_filled")
    rows = area_prepare_job(spark, base_dir).join(imp, ["listing_id"])
    for c in PCA_FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    return cut_lineage(rows.select("listing_id", *[F.col(c).cast("double").alias(c) for c in PCA_FEATURES]))


def fit_pca(rows: DataFrame, k: int | None = None):
    """Standardize (sample deviation) and fit PCA; returns the fitted stages,
    the sign-fixed loadings (feature x component) and the variance shares."""
    sds = rows.agg(*[F.stddev_samp(c).alias(c) for c in PCA_FEATURES]).first()
    flat = [c for c in PCA_FEATURES if not sds[c] or sds[c] == 0]
    if flat:
        raise ValueError(f"constant feature(s) cannot be standardized: {flat}")
    k = k or len(PCA_FEATURES)
    vec = VectorAssembler(inputCols=PCA_FEATURES, outputCol="_raw").transform(rows)
    scaler = StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True).fit(vec)
    z = scaler.transform(vec)
    pca = PCA(k=k, inputCol="_z", outputCol="_pc").fit(z)
    pc = pca.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = abs(pc[:, j]).argmax()
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return scaler, pc, list(pca.explainedVariance.toArray())


def listing_pca_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, pc, share = fit_pca(_pca_rows(spark, base_dir))
    rows = [(j + 1, f, float(pc[i, j]), float(share[j]))
            for j in range(pc.shape[1]) for i, f in enumerate(PCA_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double, variance_share double")


def similar_listings(spark: SparkSession, base_dir: str, query_ids: Sequence[int] | None = None,
                     k: int = 5, components: int = 3) -> DataFrame:
    """For each query listing, the ``k`` nearest other listings by Euclidean
    distance between their first principal-component scores.

    The query rows are a caller-given list, so the broadcast side of the
    distance join is bounded by that list; the per-query top-k filter lets
    Spark limit each query's candidates inside every partition before the
    shuffle.
    """
    rows = _pca_rows(spark, base_dir)
    scaler, pc, _ = fit_pca(rows)
    scaled = scaler.transform(VectorAssembler(inputCols=PCA_FEATURES, outputCol="_raw").transform(rows))
    arr = vector_to_array(F.col("_z"))
    scores = scaled.select("listing_id", *[
        sum((arr[i] * float(pc[i, j]) for i in range(len(PCA_FEATURES))), F.lit(0.0)).alias(f"s{j}")
        for j in range(components)])
    if query_ids is None:
        queries = scores.orderBy("listing_id").limit(3)
    else:
        queries = scores.where(F.col("listing_id").isin(list(query_ids)))
    q = queries.select(F.col("listing_id").alias("query_id"),
                       *[F.col(f"s{j}").alias(f"q{j}") for j in range(components)])
    dist = F.sqrt(sum(((F.col(f"s{j}") - F.col(f"q{j}")) ** 2 for j in range(components)), F.lit(0.0)))
    pairs = scores.join(F.broadcast(q), F.col("listing_id") != F.col("query_id")).select(
        "query_id", "listing_id", dist.alias("distance"))
    w = Window.partitionBy("query_id").orderBy("distance", "listing_id")
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "listing_id", "distance")


def similar_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_listings(spark, base_dir)


# ------------------------------------------------------ price descriptives


def gradient_descent(rows: DataFrame, x: str, y: str, rate: float = 0.01, steps: int = 100) -> DataFrame:
    """Full-batch gradient descent of y = w0 + w1 x on squared error.

    The gradient and loss are functions of five moments (means of x, y, x^2,
    x y and y^2), so Spark makes one pass over the rows and every step then
    uses those moments exactly; the data are not rescanned per step.
    """
    m = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.avg(F.col(x)).alias("mx"), F.avg(F.col(y)).alias("my"),
        F.avg(F.col(x) * F.col(x)).alias("mxx"), F.avg(F.col(x) * F.col(y)).alias("mxy"),
        F.avg(F.col(y) * F.col(y)).alias("myy"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples():
            w0 = w1 = 0.0
            for step in range(1, steps + 1):
                me = w0 + w1 * r.mx - r.my
                mex = w0 * r.mx + w1 * r.mxx - r.mxy
                w0, w1 = w0 - rate * 2 * me, w1 - rate * 2 * mex
                loss = (w0 * w0 + w1 * w1 * r.mxx + r.myy + 2 * w0 * w1 * r.mx
                        - 2 * w0 * r.my - 2 * w1 * r.mxy)
                out.append((step, w0, w1, loss))
        return pd.DataFrame(out, columns=["step", "w0", "w1", "loss"])

    return stats.map_rows(m, run, "step int, w0 double, w1 double, loss double")


def gradient_descent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = load_distinct(spark, base_dir, "listings").select(
        present("price").alias("price"), F.col("bedrooms").cast("double").alias("bedrooms"))
    return gradient_descent(rows, "bedrooms", "price")


def price_bands(listings: DataFrame) -> DataFrame:
    """Low, medium or high price by the exact terciles of price."""
    priced = listings.where(F.col("price").isNotNull()).select("listing_id", "price")
    q = exact_quantiles(priced, "price", [1 / 3, 2 / 3]).agg(
        F.min("q").alias("p33"), F.max("q").alias("p67"))
    out = priced.join(q, how="inner", on=F.lit(True))
    p = F.col("price")
    return out.select("listing_id", "price", F.when(p <= F.col("p33"), "low")
                      .when(p <= F.col("p67"), "medium").otherwise("high").alias("band"))


def price_bands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_bands(load_distinct(spark, base_dir, "listings"))


def price_deciles_approx(listings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate price deciles per city and room type; the rank error is
    at most n / ``accuracy`` per group and memory per group is bounded."""
    probs = [d / 10 for d in range(1, 10)]
    g = listings.where(F.col("price").isNotNull()).groupBy("city", "room_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", probs, accuracy).alias("_q"))
    return g.select("city", "room_type", F.posexplode("_q").alias("_i", "price_q"), "n").select(
        "city", "room_type", (F.col("_i") + 1).alias("decile"), "n", "price_q")


def price_deciles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_deciles_approx(load_distinct(spark, base_dir, "listings"))


# --------------------------------------------------------------- profiles


def profile_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.
    Moments come from one wide aggregation; quartiles are exact."""
    aggs = []
    for c in columns:
        v = present(c)
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__sd").alias("std"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns])).alias("s")
    moments = wide.select(stack).select("s.*")
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), present(c).alias("v"))
                                         for c in columns])).alias("s")).select("s.*")
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"])
    qw = q.groupBy("column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("q"))).alias("q25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("q"))).alias("q75"))
    return moments.join(qw, ["column_name"], "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def profile_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_distinct(spark, base_dir, "listings")
    return profile_summary(df, numeric_columns(df))


def _missing(df: DataFrame, c: str) -> Column:
    f = df.schema[c].dataType
    if isinstance(f, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def profile_missing(df: DataFrame) -> DataFrame:
    """NULL (and NaN) count and share per column; share of zeros among the
    present values of numeric columns.  One aggregation over the table."""
    cols = df.columns
    numeric = set(numeric_columns(df, exclude=()))
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in cols:
        aggs.append(F.count_if(_missing(df, c)).alias(f"{c}__null"))
        if c in numeric:
            aggs.append(F.count_if(~_missing(df, c) & (F.col(c) == 0)).alias(f"{c}__zero"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
        (F.col(f"{c}__zero") if c in numeric else F.lit(None).cast("long")).alias("_zero"))
        for c in cols])).alias("s")
    out = wide.select("__n", stack).select("__n", "s.*")
    present_n = F.col("__n") - F.col("null_count")
    return out.select(
        "column_name", "null_count", F.try_divide(F.col("null_count"), F.col("__n").cast("double")).alias("null_share"),
        F.when(F.col("_zero").isNotNull() & (present_n > 0), F.col("_zero") / present_n).alias("zero_share"))


def profile_missing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_missing(load_distinct(spark, base_dir, "listings"))


def prune_columns(df: DataFrame, max_null_share: float = 0.9) -> DataFrame:
    """Columns with a single value (NULL counted as a value) or mostly empty."""
    aggs = []
    for c in df.columns:
        aggs.append((F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(f"{c}__d"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__d").alias("distinct_values"))
                                for c in df.columns])).alias("s")
    d = wide.select(stack).select("s.*")
    miss = profile_missing(df).select("column_name", "null_share")
    out = d.join(miss, ["column_name"])
    single = F.col("distinct_values") == 1
    empty = F.col("null_share") > max_null_share
    return out.select("column_name", F.col("distinct_values").cast("long").alias("distinct_values"),
                      "null_share", single.alias("single_valued"), empty.alias("mostly_empty"),
                      (single | empty).alias("drop"))


def prune_columns_job(spark: SparkSession, base_dir: str, max_null_share: float = 0.9) -> DataFrame:
    return prune_columns(load_distinct(spark, base_dir, "listings"), max_null_share)


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) rows of the present values of ``columns``."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(c).alias("v")) for c in columns])).alias("s")).select(
        "s.*").where(F.col("v").isNotNull())


def bin_edges(long: DataFrame, bins: int) -> DataFrame:
    """Per column: lo, hi (widened by 0.5 when equal) and the bin width."""
    b = long.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    same = F.col("lo") == F.col("hi")
    b = b.select("column_name", F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                 F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    return b.withColumn("w", (F.col("hi") - F.col("lo")) / bins)


def bin_index(bins: int) -> Column:
    return F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms of several columns, empty bins included.  The
    per-column edges are a small table (one row per column)."""
    long = long_values(df, columns)
    edges = bin_edges(long, bins)
    counts = long.join(edges, ["column_name"]).groupBy("column_name", bin_index(bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = edges.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select("column_name", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histograms_job(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    df = load_distinct(spark, base_dir, "listings")
    return histograms(df, numeric_columns(df), bins)


def kernel_density(values: DataFrame, col: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density on a regular grid, bandwidth by the rule
    0.9 * min(sd, IQR / 1.34) * n^-0.2.

    Each value contributes to every grid point: the grid (a fixed number of
    points) is generated per row and summed with partial aggregation, so the
    shuffle carries ``points`` rows per partition, not per value."""
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    m = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
              F.min("v").alias("lo"), F.max("v").alias("hi"))
    q = exact_quantiles(v, "v", [0.25, 0.75]).agg((F.max("q") - F.min("q")).alias("iqr"))
    p = m.join(q, how="inner", on=F.lit(True))
    spread = F.when(F.col("iqr") > 0, F.least(F.col("sd"), F.col("iqr") / 1.34)).otherwise(F.col("sd"))
    p = p.withColumn("bw", 0.9 * spread * F.pow(F.col("n").cast("double"), -0.2))
    p = p.withColumn("start", F.col("lo") - 3 * F.col("bw")).withColumn(
        "step", ((F.col("hi") + 3 * F.col("bw")) - (F.col("lo") - 3 * F.col("bw"))) / (points - 1))
    grid = p.select("n", "bw", "start", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("x", F.col("start") + F.col("point") * F.col("step"))
    contrib = v.join(F.broadcast(grid), how="inner", on=F.lit(True))
    zz = (F.col("x") - F.col("v")) / F.col("bw")
    dens = F.exp(-0.5 * zz * zz) / F.lit((2 * 3.141592653589793) ** 0.5)
    out = contrib.groupBy("point", "x").agg((F.sum(dens) / (F.first("n") * F.first("bw"))).alias("density"))
    return out.select(F.col("point").cast("int").alias("point"), "x", "density")


def kernel_density_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kernel_density(_known_area(spark, base_dir), "square_meters")


def correlations(df: DataFrame, columns: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """Pairwise-complete Pearson correlation of every pair of columns, flagging abs(r) > threshold.

    Each Arrow batch gives matrices of counts, sums and products, which Spark adds up, so
    the pairs cost a few matrix products and not an expression each.  Columns are centred
    first, as products of large values would lose the small differences."""
    cols = sorted(columns)
    width = len(cols)
    vals = df.select(*[present(c).cast("double").alias(c) for c in cols])
    centre = np.array([m or 0.0 for m in vals.agg(*[F.avg(c) for c in cols]).first()])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((4, width, width))
        for batch in batches:
            x = batch.to_numpy(float) - centre
            known = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            # Over the rows where both columns are known: rows, sums of the first, of its squares, and products.
            total += np.stack([known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x])
        i, j = np.triu_indices(width, 1)
        yield pd.DataFrame({"i": i, "j": j, "n": total[0][i, j], "sx": total[1][i, j], "sy": total[1][j, i],
                            "sxx": total[2][i, j], "syy": total[2][j, i], "sxy": total[3][i, j]})

    parts = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    sums = vals.mapInPandas(summed, "i int, j int, " + ", ".join(f"{c} double" for c in parts)).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in parts])
    name = F.lit(cols)
    n, xx, yy = F.col("n"), F.expr("sxx - sx * sx / nullif(n, 0)"), F.expr("syy - sy * sy / nullif(n, 0)")
    # A constant column leaves a remainder of rounding errors.
    varied = (n >= 2) & (xx > 1e-12 * F.col("sxx")) & (yy > 1e-12 * F.col("syy"))
    r = F.expr("sxy - sx * sy / nullif(n, 0)") / F.sqrt(xx * yy)
    return sums.select(F.get(name, "i").alias("a"), F.get(name, "j").alias("b"), n.cast("long").alias("n"),
                       F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("r")).withColumn(
        "high", F.coalesce(F.abs("r") > threshold, F.lit(False)))


def correlations_job(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    df = load_distinct(spark, base_dir, "listings")
    return correlations(df, numeric_columns(df), threshold)


# ------------------------------------------------------ course functions


def math_functions(listings: DataFrame) -> DataFrame:
    """The course's numeric functions applied to listing columns; undefined
    results are NULL, never NaN or an error."""
    price, lon, lat = present("price"), present("longitude"), present("latitude")
    bed = F.col("bedrooms").cast("double")
    fee = present("cleaning_fee")
    dep = present("security_deposit")
    acc = F.col("accommodates")
    q = price / bed
    return listings.select(
        "listing_id",
        F.when(price >= 0, F.sqrt(price)).alias("price_sqrt"),
        (price * price).alias("price_sq"),
        F.abs(lon).alias("lon_abs"),
        F.signum(lon).cast("int").alias("lon_sign"),
        F.when(bed != 0, F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q))).cast("long").alias("price_div"),
        F.when(bed != 0, price % bed).alias("price_mod"),
        F.round(price, -1).alias("price_round_tens"),
        F.when(price >= 0, F.floor(price / 10) * 10).otherwise(F.ceil(price / 10) * 10).cast("double").alias("price_trunc_tens"),
        F.ceil(fee / 7).cast("long").alias("fee_ceil"),
        F.floor(fee / 7).cast("long").alias("fee_floor"),
        F.when(dep.isNotNull() & fee.isNotNull(), F.greatest(dep, fee)).alias("fees_max"),
        F.greatest(F.coalesce(dep, F.lit(0.0)), F.coalesce(fee, F.lit(0.0))).alias("fees_max0"),
        F.when(price > 0, F.ln(price)).alias("price_ln"),
        F.when(price > 0, F.log10(price)).alias("price_log10"),
        F.when(price > 0, F.log2(price)).alias("price_log2"),
        F.radians(lat).alias("lat_radians"),
        F.bin(acc).alias("accommodates_bin"),
        F.upper(F.hex(acc)).alias("accommodates_hex"),
    )


def math_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return math_functions(load_distinct(spark, base_dir, "listings"))


COMPARE_FUNCTIONS_SQL = [
    "CREATE OR REPLACE TEMPORARY FUNCTION compare_symbol(n INT, m INT) RETURNS STRING RETURN "
    "CASE WHEN n IS NULL OR m IS NULL THEN NULL ELSE concat(CAST(n AS STRING), ' ', "
    "CASE WHEN n > m THEN '>' WHEN n = m THEN '=' ELSE '<' END, ' ', CAST(m AS STRING)) END",
    "CREATE OR REPLACE TEMPORARY FUNCTION compare_words(n INT, m INT) RETURNS STRING RETURN "
    "CASE WHEN n IS NULL OR m IS NULL THEN NULL ELSE concat(CAST(n AS STRING), ' ', "
    "CASE WHEN n = m THEN 'iguales' WHEN n > m THEN 'es mayor que' ELSE 'es menor que' END, "
    "' ', CAST(m AS STRING)) END",
]


def compare_numbers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the two comparison functions and apply them to capacities."""
    for stmt in COMPARE_FUNCTIONS_SQL:
        spark.sql(stmt)
    return load(spark, base_dir, "listings").select(
        "listing_id",
        F.expr("compare_symbol(accommodates, guests_included)").alias("by_symbol"),
        F.expr("compare_words(accommodates, guests_included)").alias("by_words"))


# ------------------------------------------------------------- CSV stage

CSV_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv_stage(df: DataFrame, path: str) -> None:
    """Save a stage as a semicolon-separated CSV folder with a header; free
    text is quoted, quotes doubled."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv_stage(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true").csv(path)


def csv_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = new_work_path(spark, "listings_csv")
    write_csv_stage(load(spark, base_dir, "listings"), path)
    back = read_csv_stage(spark, path, LISTINGS)
    return back.select("listing_id", "price", "neighbourhood", "description")


# ------------------------------------------------- reference SQL (DuckDB)

_L = "(SELECT DISTINCT * FROM listings)"

AREA_PREPARE_SQL = f"""
WITH r AS (SELECT *, CASE WHEN square_feet * 0.092903 >= 20 THEN square_feet * 0.092903 END AS sm
           FROM {_L} WHERE city = 'Marvena' AND room_type = 'Entire home/apt'
             AND neighbourhood IS NOT NULL AND neighbourhood <> '')
SELECT listing_id, neighbourhood, accommodates, bathrooms, bedrooms, beds, price, guests_included,
  extra_people, review_scores_rating, latitude, longitude, sm AS square_meters
FROM r WHERE neighbourhood IN (SELECT neighbourhood FROM r GROUP BY 1 HAVING count(sm) > 0)"""

AREA_MISSING_SQL = f"""
WITH r AS (SELECT square_feet * 0.092903 AS sm FROM {_L}
           WHERE city = 'Marvena' AND room_type = 'Entire home/apt'
             AND neighbourhood IS NOT NULL AND neighbourhood <> '')
SELECT count(*) AS rows, 100.0 * count(*) FILTER (WHERE sm IS NULL) / count(*) AS missing_pct,
  CASE WHEN count(sm) > 0 THEN 100.0 * count(*) FILTER (WHERE sm = 0) / count(sm) END AS zero_pct
FROM r"""

PRICE_BANDS_SQL = f"""
WITH p AS (SELECT listing_id, price FROM {_L} WHERE price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT quantile_cont(price, 1/3) AS p33, quantile_cont(price, 2/3) AS p67 FROM p)
SELECT listing_id, price,
  CASE WHEN price <= p33 THEN 'low' WHEN price <= p67 THEN 'medium' ELSE 'high' END AS band
FROM p, q"""

MATH_FUNCTIONS_SQL = f"""
WITH l AS (SELECT listing_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
             CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS lon,
             CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS lat,
             CAST(bedrooms AS DOUBLE) AS bed,
             CASE WHEN isnan(cleaning_fee) THEN NULL ELSE cleaning_fee END AS fee,
             CASE WHEN isnan(security_deposit) THEN NULL ELSE security_deposit END AS dep,
             accommodates FROM {_L})
SELECT listing_id,
  CASE WHEN price >= 0 THEN sqrt(price) END AS price_sqrt,
  price * price AS price_sq, abs(lon) AS lon_abs, CAST(sign(lon) AS INTEGER) AS lon_sign,
  CASE WHEN bed <> 0 THEN CAST(trunc(price / bed) AS BIGINT) END AS price_div,
  CASE WHEN bed <> 0 THEN fmod(price, bed) END AS price_mod,
  round(price, -1) AS price_round_tens,
  CAST(trunc(price / 10) * 10 AS DOUBLE) AS price_trunc_tens,
  CAST(ceil(fee / 7) AS BIGINT) AS fee_ceil, CAST(floor(fee / 7) AS BIGINT) AS fee_floor,
  CASE WHEN dep IS NOT NULL AND fee IS NOT NULL THEN greatest(dep, fee) END AS fees_max,
  greatest(coalesce(dep, 0), coalesce(fee, 0)) AS fees_max0,
  CASE WHEN price > 0 THEN ln(price) END AS price_ln,
  CASE WHEN price > 0 THEN log10(price) END AS price_log10,
  CASE WHEN price > 0 THEN log2(price) END AS price_log2,
  radians(lat) AS lat_radians,
  ltrim(bin(accommodates), '0') AS accommodates_bin_raw,
  upper(hex(accommodates)) AS accommodates_hex_raw
FROM l"""

COMPARE_NUMBERS_SQL = """
SELECT listing_id,
  CASE WHEN accommodates IS NULL OR guests_included IS NULL THEN NULL ELSE
    accommodates || ' ' || CASE WHEN accommodates > guests_included THEN '>'
      WHEN accommodates = guests_included THEN '=' ELSE '<' END || ' ' || guests_included END AS by_symbol,
  CASE WHEN accommodates IS NULL OR guests_included IS NULL THEN NULL ELSE
    accommodates || ' ' || CASE WHEN accommodates = guests_included THEN 'iguales'
      WHEN accommodates > guests_included THEN 'es mayor que' ELSE 'es menor que' END
    || ' ' || guests_included END AS by_words
FROM listings"""

CSV_EXPORT_SQL = "SELECT listing_id, price, neighbourhood, description FROM listings"
