"""Neighbour lookups over time, split so that no key is one task.

``previous`` and ``next`` events of a key (a phone number, a user) are
usually computed with ``lag``/``lead`` over ``PARTITION BY key``.  When one
key holds a large share of all rows, that window is a single task.  Here the
window runs per (key, day), and the neighbours across day boundaries come
from a per-(key, day) summary that has one row per active day, so the work of
a hot key is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_times(
    df: DataFrame, key: str, ts: str, tie: str, prev_out: str = "previous", next_out: str = "next"
) -> DataFrame:
    """Add the previous and next ``ts`` of the same ``key``.

    Rows are ordered by ``ts`` then ``tie`` (which must be unique).  NULL keys
    form one group, as in SQL ``PARTITION BY``.
    """
    day = "_nb_day"
    d = df.withColumn(day, F.to_date(F.col(ts)))
    w = Window.partitionBy(key, day).orderBy(ts, tie)
    d = d.withColumn("_nb_prev", F.lag(ts).over(w)).withColumn("_nb_next", F.lead(ts).over(w))

    order = F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"))
    days = d.groupBy(key, day).agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    # One row per key and active day: the hot key's rows are its days.
    dw = Window.partitionBy(key).orderBy(day)
    days = days.select(
        F.col(key).alias("_nb_key"),
        F.col(day).alias("_nb_d"),
        F.lag("_last").over(dw)["t"].alias("_nb_prev_day"),
        F.lead("_first").over(dw)["t"].alias("_nb_next_day"),
    )
    joined = d.join(
        days, d[key].eqNullSafe(days["_nb_key"]) & (d[day] == days["_nb_d"]), "inner"
    )
    return joined.withColumn(prev_out, F.coalesce("_nb_prev", "_nb_prev_day")).withColumn(
        next_out, F.coalesce("_nb_next", "_nb_next_day")
    ).drop(day, "_nb_prev", "_nb_next", "_nb_key", "_nb_d", "_nb_prev_day", "_nb_next_day")


def hour_index(ts: str) -> F.Column:
    """Whole hours since 1970-01-01 00:00 of a zoneless timestamp, truncated."""
    return F.unix_date(F.to_date(F.col(ts))).cast("long") * 24 + F.hour(F.col(ts))


def hour_boundaries(a: str, b: str) -> F.Column:
    """Hour boundaries crossed from ``a`` to ``b``: both truncated to the hour."""
    return hour_index(b) - hour_index(a)
