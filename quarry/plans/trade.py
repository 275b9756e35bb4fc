"""Order star-schema dashboards: supply geography, monthly margin, product
performance, customer segments, buyer-seller trade and the purchase funnel.

The fact tables (``lineitem``, ``orders``, ``events``) are large; dimensions
(``part``, ``customer``, ``supplier``, ``nation``, ``region``) are joined on
equality keys and Spark picks broadcast or sort-merge joins from their
measured size.  Facts are pre-aggregated on the join key before a join
wherever the result allows, so the shuffle carries groups, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import load

UNKNOWN = "UNKNOWN"


def _revenue():
    return F.col("l_extendedprice") * (1 - F.col("l_discount"))


def supply_geo_distribution(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame,
                            region: DataFrame) -> DataFrame:
    """Suppliers, shipped lines, units and distinct parts per supplier nation."""
    # Pre-aggregate the fact table per (supplier, part) before the join.
    li = lineitem.groupBy("l_suppkey", "l_partkey").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("l_quantity").alias("_units"))
    sup = supplier.select("s_suppkey", "s_nationkey")
    shipped = li.join(sup, li["l_suppkey"] == sup["s_suppkey"], "inner").groupBy("s_nationkey").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_units").alias("units"),
        F.count_distinct("l_partkey").alias("parts"),
    )
    sites = sup.groupBy("s_nationkey").agg(F.count(F.lit(1)).alias("suppliers"))
    geo = nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left")
    out = geo.join(sites, geo["n_nationkey"] == sites["s_nationkey"], "left").drop("s_nationkey")
    out = out.join(shipped, out["n_nationkey"] == shipped["s_nationkey"], "left")
    return out.select(
        "r_name", "n_name",
        F.coalesce("suppliers", F.lit(0)).cast("long").alias("suppliers"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("parts", F.lit(0)).cast("long").alias("parts"),
    )


def supply_geo_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return supply_geo_distribution(*(load(spark, base_dir, t) for t in ("lineitem", "supplier", "nation", "region")))


def monthly_sales_margin(lineitem: DataFrame, orders: DataFrame, part: DataFrame,
                         cost_share: float = 0.6) -> DataFrame:
    """Revenue, mean unit price and margin per order month; cost is
    ``cost_share`` of the part's retail price per unit."""
    li = lineitem.where(
        F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull() & F.col("l_quantity").isNotNull())
    o = orders.where(F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_orderdate")
    p = part.select("p_partkey", "p_retailprice")
    rows = li.join(o, li["l_orderkey"] == o["o_orderkey"]).join(p, li["l_partkey"] == p["p_partkey"])
    m = rows.groupBy(F.trunc(F.to_date("o_orderdate"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_revenue()).alias("revenue"),
        F.sum("l_extendedprice").alias("_ext"),
        F.sum("l_quantity").alias("_qty"),
        F.sum(F.lit(cost_share) * F.col("p_retailprice") * F.col("l_quantity")).alias("cost"),
    )
    margin = F.col("revenue") - F.col("cost")
    return m.select(
        "month", "lines", "revenue",
        F.when(F.col("_qty") != 0, F.col("_ext") / F.col("_qty")).alias("mean_unit_price"),
        "cost", margin.alias("margin"),
        F.when(F.col("revenue") != 0, 100 * margin / F.col("revenue")).alias("margin_pct"),
    )


def monthly_sales_margin_job(spark: SparkSession, base_dir: str, cost_share: float = 0.6) -> DataFrame:
    return monthly_sales_margin(*(load(spark, base_dir, t) for t in ("lineitem", "orders", "part")), cost_share)


def product_performance(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Units, revenue and orders per category and brand, with the brand's
    rank (with gaps) by units inside its category.  The rank window runs on
    the aggregated table, one row per brand."""
    p = part.select("p_partkey", "p_type", "p_brand")
    rows = lineitem.join(p, lineitem["l_partkey"] == p["p_partkey"], "inner")
    g = rows.groupBy("p_type", "p_brand").agg(
        F.sum("l_quantity").alias("units"),
        F.sum(_revenue()).alias("revenue"),
        F.count_distinct("l_orderkey").alias("orders"),
    )
    # rank() puts NULL units last; a brand with no known units has no brand
    # with strictly more units than it, so it ranks 1.
    w = Window.partitionBy("p_type").orderBy(F.col("units").desc_nulls_last())
    rank = F.when(F.col("units").isNull(), F.lit(1)).otherwise(F.rank().over(w))
    return g.withColumn("popularity_rank", rank.cast("int"))


def product_performance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_performance(load(spark, base_dir, "lineitem"), load(spark, base_dir, "part"))


def customer_segments(customer: DataFrame, orders: DataFrame, nation: DataFrame) -> DataFrame:
    """Customers, buyers, orders and spend per market segment and nation.
    Orders are reduced to one row per customer before the join."""
    per_cust = orders.where(F.col("o_custkey").isNotNull()).groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("o_totalprice").alias("_spend"))
    c = customer.join(nation.select("n_nationkey", "n_name"),
                      customer["c_nationkey"] == F.col("n_nationkey"), "left")
    c = c.join(per_cust, c["c_custkey"] == per_cust["o_custkey"], "left")
    g = c.groupBy("c_mktsegment", "n_name").agg(
        F.count_distinct("c_custkey").alias("customers"),
        F.count_distinct(F.when(F.col("_orders") > 0, F.col("c_custkey"))).alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("_spend"), F.lit(0.0)).alias("spend"),
    )
    return g.withColumn(
        "spend_per_buyer", F.when(F.col("buyers") > 0, F.col("spend") / F.col("buyers")))


def customer_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_segments(*(load(spark, base_dir, t) for t in ("customer", "orders", "nation")))


def _region_of(entity: DataFrame, key: str, nation_key: str, nation: DataFrame, region: DataFrame,
               out: str) -> DataFrame:
    nr = nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left").select(
        "n_nationkey", "r_name")
    e = entity.select(key, nation_key)
    return e.join(nr, e[nation_key] == nr["n_nationkey"], "left").select(
        F.col(key), F.col("r_name").alias(out))


def trade_star_report(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame,
                      nation: DataFrame, region: DataFrame) -> DataFrame:
    """Lines and revenue between buyer and seller regions.

    The nation table plays two roles.  Orders are first reduced to
    (order, buyer region) so the fact table joins to one narrow table per
    side; a missing link at any point gives 'UNKNOWN' on that side."""
    buyer = _region_of(customer, "c_custkey", "c_nationkey", nation, region, "buyer_region")
    order_region = orders.select("o_orderkey", "o_custkey").join(
        buyer, F.col("o_custkey") == buyer["c_custkey"], "left").select("o_orderkey", "buyer_region")
    seller = _region_of(supplier, "s_suppkey", "s_nationkey", nation, region, "seller_region")
    li = lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
    rows = li.join(order_region, li["l_orderkey"] == order_region["o_orderkey"], "left").join(
        seller, li["l_suppkey"] == seller["s_suppkey"], "left")
    return rows.groupBy(
        F.coalesce("buyer_region", F.lit(UNKNOWN)).alias("buyer_region"),
        F.coalesce("seller_region", F.lit(UNKNOWN)).alias("seller_region"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(_revenue()).alias("revenue"))


def trade_star_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trade_star_report(*(load(spark, base_dir, t) for t in
                               ("lineitem", "orders", "customer", "supplier", "nation", "region")))


FUNNEL_STEPS = ["view", "click", "purchase"]


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Users reaching view, then click at or after it, then purchase at or
    after that.  Each step is an aggregate to one row per user joined to the
    next step's events, so no user's events are gathered in one place."""
    ev = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "event_type", "ts")
    reach = ev.where(F.col("event_type") == FUNNEL_STEPS[0]).groupBy("user_id").agg(F.min("ts").alias("t1"))
    frames = [reach]
    for i, step in enumerate(FUNNEL_STEPS[1:], start=2):
        prev = frames[-1]
        nxt = ev.where(F.col("event_type") == step).join(prev.select("user_id", f"t{i-1}"), ["user_id"])
        frames.append(nxt.where(F.col("ts") >= F.col(f"t{i-1}")).groupBy("user_id").agg(
            F.min("ts").alias(f"t{i}")))
    counts = [f.agg(F.count(F.lit(1)).alias("users")).select(
        F.lit(i + 1).alias("step"), F.lit(FUNNEL_STEPS[i]).alias("event_type"), "users")
        for i, f in enumerate(frames)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    first = counts[0].select(F.col("users").alias("_u1"))
    return out.join(first, how="inner", on=F.lit(True)).select(
        "step", "event_type", "users",
        F.when(F.col("_u1") > 0, F.col("users") / F.col("_u1")).alias("share"))


def purchase_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_funnel(load(spark, base_dir, "events"))


def lineitem_multisets(lineitem: DataFrame) -> DataFrame:
    """Sum, union, intersection and difference of the multisets of part keys
    of returned ('R') and not returned ('N') lines, in one aggregation."""
    li = lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_returnflag").isin("R", "N"))
    g = li.groupBy("l_partkey").agg(
        F.count_if(F.col("l_returnflag") == "R").alias("count_a"),
        F.count_if(F.col("l_returnflag") == "N").alias("count_b"),
    )
    a, b = F.col("count_a"), F.col("count_b")
    return g.select(
        "l_partkey", "count_a", "count_b", (a + b).alias("sum"), F.greatest(a, b).alias("union"),
        F.least(a, b).alias("intersection"), F.greatest(a - b, F.lit(0)).alias("difference"))


def lineitem_multisets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lineitem_multisets(load(spark, base_dir, "lineitem"))


# ------------------------------------------------- reference SQL (DuckDB)

SUPPLY_GEO_DISTRIBUTION_SQL = """
WITH sites AS (SELECT s_nationkey, count(*) AS suppliers FROM supplier GROUP BY 1),
shipped AS (SELECT s.s_nationkey, count(*) AS lines, sum(l.l_quantity) AS units,
                   count(DISTINCT l.l_partkey) AS parts
            FROM lineitem l JOIN supplier s ON l.l_suppkey = s.s_suppkey GROUP BY 1)
SELECT r.r_name, n.n_name, coalesce(sites.suppliers, 0) AS suppliers,
  coalesce(shipped.lines, 0) AS lines, coalesce(shipped.units, 0.0) AS units,
  coalesce(shipped.parts, 0) AS parts
FROM nation n LEFT JOIN region r ON n.n_regionkey = r.r_regionkey
LEFT JOIN sites ON sites.s_nationkey = n.n_nationkey
LEFT JOIN shipped ON shipped.s_nationkey = n.n_nationkey"""

MONTHLY_SALES_MARGIN_SQL = """
WITH r AS (
  SELECT date_trunc('month', o.o_orderdate)::DATE AS month, l.l_extendedprice, l.l_discount,
         l.l_quantity, p.p_retailprice
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
  JOIN part p ON l.l_partkey = p.p_partkey
  WHERE l.l_extendedprice IS NOT NULL AND l.l_discount IS NOT NULL AND l.l_quantity IS NOT NULL
    AND o.o_orderdate IS NOT NULL),
g AS (SELECT month, count(*) AS lines, sum(l_extendedprice * (1 - l_discount)) AS revenue,
        sum(l_extendedprice) AS ext, sum(l_quantity) AS qty,
        sum(0.6 * p_retailprice * l_quantity) AS cost FROM r GROUP BY month)
SELECT month, lines, revenue, CASE WHEN qty <> 0 THEN ext / qty END AS mean_unit_price,
  cost, revenue - cost AS margin,
  CASE WHEN revenue <> 0 THEN 100 * (revenue - cost) / revenue END AS margin_pct
FROM g"""

PRODUCT_PERFORMANCE_SQL = """
WITH g AS (SELECT p.p_type, p.p_brand, sum(l.l_quantity) AS units,
             sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue,
             count(DISTINCT l.l_orderkey) AS orders
           FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY ALL)
SELECT g.*, CAST(1 + (SELECT count(*) FROM g g2 WHERE g2.p_type IS NOT DISTINCT FROM g.p_type
                        AND g2.units > g.units) AS INTEGER) AS popularity_rank
FROM g"""

CUSTOMER_SEGMENTS_SQL = """
WITH pc AS (SELECT o_custkey, count(*) AS n, sum(o_totalprice) AS spend FROM orders
            WHERE o_custkey IS NOT NULL GROUP BY 1),
c AS (SELECT c.c_custkey, c.c_mktsegment, n.n_name, pc.n, pc.spend FROM customer c
      LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
      LEFT JOIN pc ON pc.o_custkey = c.c_custkey)
SELECT c_mktsegment, n_name, count(DISTINCT c_custkey) AS customers,
  count(DISTINCT c_custkey) FILTER (WHERE n > 0) AS buyers,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS orders, coalesce(sum(spend), 0.0) AS spend,
  CASE WHEN count(DISTINCT c_custkey) FILTER (WHERE n > 0) > 0
       THEN coalesce(sum(spend), 0.0) / count(DISTINCT c_custkey) FILTER (WHERE n > 0) END
       AS spend_per_buyer
FROM c GROUP BY ALL"""

TRADE_STAR_REPORT_SQL = """
WITH nr AS (SELECT n.n_nationkey, r.r_name FROM nation n
            LEFT JOIN region r ON n.n_regionkey = r.r_regionkey)
SELECT coalesce(bn.r_name, 'UNKNOWN') AS buyer_region, coalesce(sn.r_name, 'UNKNOWN') AS seller_region,
  count(*) AS lines, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM lineitem l
LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
LEFT JOIN customer c ON o.o_custkey = c.c_custkey
LEFT JOIN nr bn ON c.c_nationkey = bn.n_nationkey
LEFT JOIN supplier s ON l.l_suppkey = s.s_suppkey
LEFT JOIN nr sn ON s.s_nationkey = sn.n_nationkey
GROUP BY ALL"""

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, min(ts) AS t1 FROM e WHERE event_type = 'view' GROUP BY 1),
c AS (SELECT e.user_id, min(e.ts) AS t2 FROM e JOIN v USING (user_id)
      WHERE e.event_type = 'click' AND e.ts >= v.t1 GROUP BY 1),
p AS (SELECT e.user_id, min(e.ts) AS t3 FROM e JOIN c USING (user_id)
      WHERE e.event_type = 'purchase' AND e.ts >= c.t2 GROUP BY 1),
s AS (SELECT 1 AS step, 'view' AS event_type, (SELECT count(*) FROM v) AS users
      UNION ALL SELECT 2, 'click', (SELECT count(*) FROM c)
      UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM p))
SELECT CAST(step AS INTEGER) AS step, event_type, users,
  CASE WHEN (SELECT count(*) FROM v) > 0 THEN users / (SELECT count(*) FROM v) END AS share
FROM s"""

LINEITEM_MULTISETS_SQL = """
WITH g AS (SELECT l_partkey, count(*) FILTER (WHERE l_returnflag = 'R') AS a,
                  count(*) FILTER (WHERE l_returnflag = 'N') AS b
           FROM lineitem WHERE l_partkey IS NOT NULL AND l_returnflag IN ('R', 'N') GROUP BY 1)
SELECT l_partkey, a AS count_a, b AS count_b, a + b AS sum, greatest(a, b) AS "union",
  least(a, b) AS intersection, greatest(a - b, 0) AS difference FROM g"""
