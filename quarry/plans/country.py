"""Country happiness rankings over a country-year panel and a 2021 snapshot.

The panel holds one row per country and year; the snapshot one row per
country for 2021, with names that may differ in case and padding.  The jobs
answer ranking and change questions: who is happiest, who ranked first most
often, where the GDP leader ranks, how mean GDP moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import rows_at_max, with_positions
from quarry.sources.tables import load

LADDER_VIEW = "country_ladder"


def happiest(snapshot: DataFrame) -> DataFrame:
    """Countries tied at the top 2021 ladder score."""
    return rows_at_max(snapshot, "ladder_score").select("country_name", "ladder_score")


def happiest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return happiest(load(spark, base_dir, "country_snapshot"))


def happiest_by_region(snapshot: DataFrame) -> DataFrame:
    """Countries tied at the top score of their regional indicator."""
    return rows_at_max(snapshot, "ladder_score", ["regional_indicator"]).select(
        "regional_indicator", "country_name", "ladder_score")


def happiest_by_region_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return happiest_by_region(load(spark, base_dir, "country_snapshot"))


def consolidate(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Country-year ladder 2005-2021: panel rows plus the snapshot as 2021.

    Snapshot names are trimmed and matched to the panel without regard to
    case; a matched country takes the panel's spelling.
    """
    match = F.lower(F.btrim(F.col("country_name")))
    spelling = panel.groupBy(match.alias("_k")).agg(F.min("country_name").alias("_panel_name"))
    snap = snapshot.select(
        match.alias("_k"), F.btrim(F.col("country_name")).alias("_trimmed"),
        F.col("ladder_score").alias("life_ladder"))
    snap = snap.join(spelling, ["_k"], "left").select(
        F.coalesce("_panel_name", "_trimmed").alias("country_name"),
        F.lit(2021).alias("year"), "life_ladder")
    rows = panel.select("country_name", "year", "life_ladder").unionByName(snap)
    return rows.distinct()


def consolidate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the consolidated table and register it as a view for SQL."""
    out = consolidate(load(spark, base_dir, "country_panel"), load(spark, base_dir, "country_snapshot"))
    out.createOrReplaceTempView(LADDER_VIEW)
    return spark.table(LADDER_VIEW)


def most_years_first(ladder: DataFrame) -> DataFrame:
    """Years each country ranked first; a tie credits each tied country once."""
    firsts = rows_at_max(ladder, "life_ladder", ["year"]).select("country_name", "year").distinct()
    counts = firsts.groupBy("country_name").agg(F.count(F.lit(1)).alias("years_first"))
    top = counts.agg(F.max("years_first").alias("_top"))
    return counts.join(top, how="inner", on=F.lit(True)).select(
        "country_name", "years_first", (F.col("years_first") == F.col("_top")).alias("is_top"))


def most_years_first_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_years_first(
        consolidate(load(spark, base_dir, "country_panel"), load(spark, base_dir, "country_snapshot")))


def gdp_leader_ladder_rank(panel: DataFrame, year: int = 2020) -> DataFrame:
    """Ladder rank (with gaps) in ``year`` of the country leading log GDP.

    Ranks come from the distributed ranking operator over that year's rows,
    not from a single-partition window."""
    y = panel.where(F.col("year") == year)
    ranked = with_positions(y, [F.col("life_ladder").desc()], how="rank", out="ladder_rank")
    leaders = rows_at_max(ranked.where(F.col("log_gdp_per_capita").isNotNull()), "log_gdp_per_capita")
    return leaders.select("country_name", "log_gdp_per_capita", "life_ladder",
                          F.col("ladder_rank").cast("int").alias("ladder_rank"))


def gdp_leader_ladder_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return gdp_leader_ladder_rank(load(spark, base_dir, "country_panel"))


def mean_gdp_change(panel: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Percent change of mean log GDP from the 2020 panel to the 2021
    snapshot, in one aggregation over both sources."""
    both = panel.where(F.col("year") == 2020).select(
        F.lit(2020).alias("src"), F.col("log_gdp_per_capita").alias("v")
    ).unionByName(snapshot.select(F.lit(2021).alias("src"), F.col("logged_gdp_per_capita").alias("v")))
    m = both.agg(
        F.avg(F.when(F.col("src") == 2020, F.col("v"))).alias("mean_2020"),
        F.avg(F.when(F.col("src") == 2021, F.col("v"))).alias("mean_2021"),
    )
    a, b = F.col("mean_2020"), F.col("mean_2021")
    return m.select(
        "mean_2020", "mean_2021",
        F.when(a != 0, (b - a) / a * 100).alias("pct_change"),
        F.when(b < a, "down").when(b > a, "up").when(b == a, "equal").alias("direction"),
    )


def mean_gdp_change_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_gdp_change(load(spark, base_dir, "country_panel"), load(spark, base_dir, "country_snapshot"))


def life_expectancy_leader(panel: DataFrame) -> DataFrame:
    """Countries reaching the greatest healthy life expectancy, the first
    year they did, and their 2019 value."""
    hle = F.col("healthy_life_expectancy_at_birth")
    best = panel.agg(F.max(hle).alias("_max"))
    p = panel.join(best, how="inner", on=F.lit(True))
    at_max = hle == F.col("_max")
    per = p.groupBy("country_name").agg(
        F.max(at_max.cast("int")).alias("_hit"),
        F.first("_max").alias("max_value"),
        F.min(F.when(at_max, F.col("year"))).alias("max_year"),
        F.max(F.when(F.col("year") == 2019, hle)).alias("value_2019"),
    )
    return per.where(F.col("_hit") == 1).select("country_name", "max_value", "max_year", "value_2019")


def life_expectancy_leader_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return life_expectancy_leader(load(spark, base_dir, "country_panel"))


def top_k(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Countries whose rank (1 + number of strictly higher scores) is at most
    ``k``; ties at the boundary can return more than ``k`` rows.

    The k-th best score is found with a distributed top-k (``limit`` after a
    sort plans as TakeOrderedAndProject), so only the candidates at or above
    it are ranked."""
    kth = snapshot.select("ladder_score").orderBy(F.col("ladder_score").desc()).limit(k).agg(
        F.min("ladder_score").alias("_kth"))
    cand = snapshot.join(kth, snapshot["ladder_score"] >= kth["_kth"], "left_semi")
    ranked = with_positions(cand, [F.col("ladder_score").desc()], how="rank")
    return ranked.where(F.col("position") <= k).select(
        F.col("position").cast("int").alias("position"), "country_name", "regional_indicator", "ladder_score")


def top_k_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return top_k(load(spark, base_dir, "country_snapshot"), k)


# ------------------------------------------------- reference SQL (DuckDB)

HAPPIEST_SQL = """
SELECT country_name, ladder_score FROM country_snapshot
WHERE ladder_score = (SELECT max(ladder_score) FROM country_snapshot)"""

HAPPIEST_BY_REGION_SQL = """
SELECT regional_indicator, country_name, ladder_score FROM country_snapshot s
WHERE ladder_score = (SELECT max(ladder_score) FROM country_snapshot t
                      WHERE t.regional_indicator = s.regional_indicator)"""

CONSOLIDATE_SQL = """
WITH sp AS (SELECT lower(trim(country_name)) AS k, min(country_name) AS pn
            FROM country_panel GROUP BY 1),
snap AS (SELECT coalesce(sp.pn, trim(s.country_name)) AS country_name, 2021 AS year,
                s.ladder_score AS life_ladder
         FROM country_snapshot s LEFT JOIN sp ON lower(trim(s.country_name)) = sp.k)
SELECT DISTINCT country_name, CAST(year AS INTEGER) AS year, life_ladder FROM (
  SELECT country_name, year, life_ladder FROM country_panel UNION ALL SELECT * FROM snap)"""

MOST_YEARS_FIRST_SQL = f"""
WITH l AS ({CONSOLIDATE_SQL}),
f AS (SELECT DISTINCT country_name, year FROM l
      WHERE life_ladder = (SELECT max(life_ladder) FROM l l2 WHERE l2.year = l.year)),
c AS (SELECT country_name, count(*) AS years_first FROM f GROUP BY 1)
SELECT country_name, years_first, years_first = (SELECT max(years_first) FROM c) AS is_top FROM c"""

GDP_LEADER_LADDER_RANK_SQL = """
WITH y AS (SELECT * FROM country_panel WHERE year = 2020)
SELECT country_name, log_gdp_per_capita, life_ladder,
  CAST(1 + (SELECT count(*) FROM y y2 WHERE y2.life_ladder > y.life_ladder) AS INTEGER) AS ladder_rank
FROM y WHERE log_gdp_per_capita = (SELECT max(log_gdp_per_capita) FROM y)"""

MEAN_GDP_CHANGE_SQL = """
WITH m AS (SELECT (SELECT avg(log_gdp_per_capita) FROM country_panel WHERE year = 2020) AS a,
                  (SELECT avg(logged_gdp_per_capita) FROM country_snapshot) AS b)
SELECT a AS mean_2020, b AS mean_2021,
  CASE WHEN a <> 0 THEN (b - a) / a * 100 END AS pct_change,
  CASE WHEN b < a THEN 'down' WHEN b > a THEN 'up' WHEN a = b THEN 'equal' END AS direction
FROM m"""

LIFE_EXPECTANCY_LEADER_SQL = """
WITH mx AS (SELECT max(healthy_life_expectancy_at_birth) AS v FROM country_panel)
SELECT country_name, (SELECT v FROM mx) AS max_value,
  min(year) FILTER (WHERE healthy_life_expectancy_at_birth = (SELECT v FROM mx)) AS max_year,
  max(healthy_life_expectancy_at_birth) FILTER (WHERE year = 2019) AS value_2019
FROM country_panel GROUP BY country_name
HAVING bool_or(healthy_life_expectancy_at_birth = (SELECT v FROM mx))"""

TOP_K_SQL = """
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY ladder_score DESC) AS INTEGER) AS position,
         country_name, regional_indicator, ladder_score FROM country_snapshot)
WHERE position <= 10"""
