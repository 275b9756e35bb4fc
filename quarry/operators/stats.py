"""Statistical tests from sufficient statistics.

Spark reduces the rows to a handful of numbers (counts, sums, rank sums per
group); the tail probabilities are then computed on those few aggregated
rows by a pandas function.  No per-row Python runs over the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import distributions as dist
from quarry.operators.ranking import exact_quantiles, with_positions


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of an aggregated DataFrame."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def _nan_to_none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def one_sample_t(values: DataFrame, col: str, mu: float = 0.0) -> DataFrame:
    """One-sample t test of the mean of ``col`` against ``mu`` with a 95% interval."""
    agg = values.agg(
        F.count(F.col(col)).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd"))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples():
            n, mean, sd = int(r.n), r.mean, r.sd
            if n < 2 or sd is None or (isinstance(sd, float) and math.isnan(sd)):
                out.append((n, _nan_to_none(mean), None, None, None, None, None, None))
                continue
            df_ = n - 1
            se = sd / math.sqrt(n)
            t = (mean - mu) / se if se > 0 else float("nan")
            p = dist.t_two_sided_p(t, df_)
            tq = dist.t_quantile(0.975, df_)
            out.append((n, mean, sd, _nan_to_none(t), df_, _nan_to_none(p), mean - tq * se, mean + tq * se))
        return pd.DataFrame(out, columns=["n", "mean", "sd", "t", "df", "p_value", "ci_low", "ci_high"])

    return map_rows(agg, finish, "n long, mean double, sd double, t double, df long, p_value double, "
                                 "ci_low double, ci_high double")


def group_moments(values: DataFrame, value: str, group: str) -> DataFrame:
    """Per-group count, mean and sum of squared deviations."""
    return values.groupBy(group).agg(
        F.count(F.col(value)).alias("n"), F.avg(value).alias("mean"),
        (F.coalesce(F.var_samp(value), F.lit(0.0)) * (F.count(F.col(value)) - 1)).alias("ss"))


def anova_oneway(values: DataFrame, value: str, group: str) -> DataFrame:
    """One-way analysis of variance of ``value`` by ``group``."""
    g = group_moments(values, value, group)
    tot = g.agg(
        F.sum("n").alias("n_total"), F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"))
    j = g.join(tot, how="inner", on=F.lit(True))
    agg = j.agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("ss_between"),
        F.sum("ss").alias("ss_within"),
        (F.first("k") - 1).cast("long").alias("df_between"),
        (F.first("n_total") - F.first("k")).cast("long").alias("df_within"))
    agg = agg.select(
        "ss_between", "ss_within", "df_between", "df_within",
        F.try_divide("ss_between", "df_between").alias("ms_between"),
        F.try_divide("ss_within", "df_within").alias("ms_within"))
    agg = agg.withColumn("f", F.try_divide("ms_between", "ms_within"))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.copy()
        pdf["p_value"] = [
            _nan_to_none(dist.f_upper_tail(f, d1, d2)) if f is not None and not pd.isna(f) else None
            for f, d1, d2 in zip(pdf["f"], pdf["df_between"], pdf["df_within"])]
        return pdf

    return map_rows(agg, finish, "ss_between double, ss_within double, df_between long, "
                                 "df_within long, ms_between double, ms_within double, f double, "
                                 "p_value double")


def kruskal_wallis(values: DataFrame, value: str, group: str) -> DataFrame:
    """Kruskal-Wallis H with mid-ranks for ties and the tie correction.

    Mid-ranks come from the distributed ranking operator (rank with gaps of
    each value plus half its tie count), so no single task sorts all values.
    """
    v = values.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(
        F.col("v").isNotNull())
    ranked = with_positions(v.select("v"), ["v"], how="rank", out="r")
    per_value = ranked.groupBy("v").agg(F.count(F.lit(1)).alias("t"), F.min("r").alias("r"))
    per_value = per_value.withColumn("mid", F.col("r") + (F.col("t") - 1) / 2.0)
    cells = v.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    sums = cells.join(per_value, ["v"]).groupBy("g").agg(
        F.sum("c").alias("n_g"), F.sum(F.col("c") * F.col("mid")).alias("R_g"))
    ties = per_value.agg(F.sum(F.col("t").cast("double") ** 3 - F.col("t")).alias("tie"))
    stats = sums.agg(
        F.sum("n_g").alias("n_total"), F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("R_g") ** 2 / F.col("n_g")).alias("S")).join(ties, how="inner", on=F.lit(True))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for r in pdf.itertuples():
            N, k = int(r.n_total), int(r.groups)
            h = 12.0 / (N * (N + 1)) * r.S - 3.0 * (N + 1) if N > 0 else float("nan")
            corr = 1.0 - r.tie / (N ** 3 - N) if N > 1 else float("nan")
            stat = h / corr if corr and corr > 0 else float("nan")
            df_ = k - 1
            p = dist.chi2_upper_tail(stat, df_) if df_ > 0 else float("nan")
            out.append((N, k, _nan_to_none(stat), df_, _nan_to_none(p)))
        return pd.DataFrame(out, columns=["n", "groups", "statistic", "df", "p_value"])

    return map_rows(stats, finish, "n long, groups long, statistic double, df long, p_value double")


def tukey_pairs(values: DataFrame, value: str, group: str) -> DataFrame:
    """Tukey honest-significance comparison of every pair of groups.

    The pair table has one row per pair of groups (not of rows); the
    studentized-range probabilities are computed on it by a pandas function.
    """
    g = group_moments(values, value, group)
    tot = g.agg(F.sum("n").alias("n_total"), F.count(F.lit(1)).alias("k"),
                F.sum("ss").alias("ssw"))
    a = g.select(F.col(group).alias("a"), F.col("n").alias("n_a"), F.col("mean").alias("mean_a"))
    b = g.select(F.col(group).alias("b"), F.col("n").alias("n_b"), F.col("mean").alias("mean_b"))
    pairs = a.join(b, F.col("a") < F.col("b")).join(tot, how="inner", on=F.lit(True))
    pairs = pairs.select(
        "a", "b", (F.col("mean_b") - F.col("mean_a")).alias("diff"),
        (F.col("ssw") / (F.col("n_total") - F.col("k"))).alias("mse"),
        "n_a", "n_b", "k", (F.col("n_total") - F.col("k")).alias("dfw"))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        qcrit: dict = {}
        rows = []
        for r in pdf.itertuples():
            se = math.sqrt(r.mse / 2.0 * (1.0 / r.n_a + 1.0 / r.n_b))
            q = abs(r.diff) / se if se > 0 else float("nan")
            key = (int(r.k), float(r.dfw))
            if key not in qcrit:
                qcrit[key] = dist.qtukey(0.95, *key)
            p = 1.0 - dist.ptukey(q, *key) if not math.isnan(q) else float("nan")
            half = qcrit[key] * se
            rows.append((r.a, r.b, r.diff, _nan_to_none(q), _nan_to_none(p), r.diff - half, r.diff + half))
        return pd.DataFrame(rows, columns=["a", "b", "diff", "q", "p_adj", "lwr", "upr"])

    return map_rows(pairs, finish, "a string, b string, diff double, q double, p_adj double, "
                                   "lwr double, upr double")


def summary_quantiles(values: DataFrame, col: str, probs) -> DataFrame:
    """Exact interpolated quantiles of one column (one row per probability)."""
    return exact_quantiles(values, col, probs)


__all__ = [
    "anova_oneway", "kruskal_wallis", "map_rows", "one_sample_t", "tukey_pairs", "Window",
]
