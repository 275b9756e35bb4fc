"""Ranks, positions and exact quantiles over whole tables without a
single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Here the rows are range-partitioned on the group and order columns instead;
each partition numbers its own rows, and a small table of per-partition
counts (one row per partition and group) supplies the offsets.  Equal sort
keys always land in the same range partition, so ranks with ties are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_order(c: ColumnLike) -> Column:
    """The sort expression of ``c``; range partitioning keeps its direction."""
    return _col(c)


def with_positions(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    group_by: Sequence[str] = (),
    how: str = "row_number",
    out: str = "position",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based (or ``start``-based) position of each row.

    ``how`` is ``row_number`` (dense positions, ties broken arbitrarily unless
    ``order_by`` is total), ``rank`` (ties share the first position, gaps
    after) or ``dense_rank`` (ties share, no gaps).  Positions restart for
    every value of ``group_by``; NULL group values form one group.
    """
    if how not in ("row_number", "rank", "dense_rank"):
        raise ValueError(f"unknown ranking {how!r}")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(g) for g in group_by]
    order_cols = [_strip_order(c) for c in order_by]

    parted = df.repartitionByRange(n, *group_cols, *order_cols).withColumn(
        "_part", F.spark_partition_id()
    )
    local_w = Window.partitionBy("_part", *group_by).orderBy(*order_cols)
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[how]
    # Written once: Spark samples the range bounds anew whenever the rows are
    # computed again, and numbering and counting must see the same partitions.
    parted = cut_lineage(parted.withColumn("_local", fn().over(local_w)))

    # Per (partition, group): how many positions the partition consumes.
    if how == "dense_rank":
        used = F.max("_local")
    else:
        used = F.count(F.lit(1))
    sizes = parted.groupBy("_part", *group_by).agg(used.alias("_used"))
    # One row per partition and group: bounded by partitions x groups that
    # straddle partitions, so the window below stays small per group.
    offset_w = (
        Window.partitionBy(*group_by)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(group_by)],
        F.coalesce(F.sum("_used").over(offset_w), F.lit(0)).alias("_offset"),
    )
    keys = [F.col("_part") == F.col("_o_part")] + [
        F.col(g).eqNullSafe(F.col(f"_o_{i}")) for i, g in enumerate(group_by)
    ]
    joined = parted.join(offsets, keys, "inner")
    return joined.withColumn(
        out, (F.col("_local") + F.col("_offset") + F.lit(start - 1)).cast("long")
    ).drop("_part", "_local", "_offset", "_o_part", *[f"_o_{i}" for i in range(len(group_by))])


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For each group with ``n`` non-NULL, non-NaN values and each ``p``, the
    result is the value at position ``p * (n - 1)`` counted from 0,
    interpolated between its two neighbours.  Returns one row per group and
    probability: group columns, ``prob``, ``n`` and ``q``.  Only the two
    order statistics around each position are kept, so nothing per group is
    gathered into one task.
    """
    vals = df.select(*group_by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    pos = with_positions(vals, ["_v"], group_by, how="row_number", out="_pos", start=0)
    counts = vals.groupBy(*group_by).agg(F.count(F.lit(1)).alias("n"))
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    wanted = counts.select(*group_by, "n", F.explode(prob_arr).alias("prob")).withColumn(
        "_h", F.col("prob") * (F.col("n") - 1)
    )
    wanted = wanted.withColumn("_lo", F.floor("_h").cast("long")).withColumn(
        "_hi", F.ceil("_h").cast("long")
    )
    # Each wanted row needs two order statistics; explode them as join keys.
    need = wanted.select(
        *group_by, "prob", "n", "_h", "_lo",
        F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos"),
    )
    found = pos.select(
        *[F.col(g).alias(f"_f_{i}") for i, g in enumerate(group_by)],
        F.col("_pos").alias("_f_pos"), F.col("_v"),
    )
    keys = [F.col("_pos") == F.col("_f_pos")] + [
        F.col(g).eqNullSafe(F.col(f"_f_{i}")) for i, g in enumerate(group_by)
    ]
    picked = need.join(found, keys, "inner")
    agg = picked.groupBy(*group_by, "prob", "n", "_h", "_lo").agg(
        F.min_by("_v", "_pos").alias("_vlo"), F.max_by("_v", "_pos").alias("_vhi")
    )
    frac = F.col("_h") - F.col("_lo")
    return agg.select(
        *group_by, "prob", "n",
        (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("q"),
    )


def rows_at_max(df: DataFrame, value: str, group_by: Sequence[str] = ()) -> DataFrame:
    """All rows whose ``value`` equals the greatest value (of their group).

    Ties are all kept, unlike ``max_by``.  The maxima are an aggregate (one row
    per group, partial aggregation before the shuffle) joined back on the group
    and the value, so a heavy group is never gathered into one window.
    """
    best = df.groupBy(*group_by).agg(F.max(value).alias("_best"))
    keys = [df[value] == best["_best"]] + [df[g].eqNullSafe(best[g]) for g in group_by]
    return df.join(best, keys, "left_semi")
