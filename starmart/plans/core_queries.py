"""The ten business queries on the normalised core tables, with their
standard TPC-H meaning and the same parameters and output columns as the mart
forms (``starmart.plans.mart_queries``). Five answers differ from the mart:

* Q1 stops ``delta_days`` (91) before the cutoff.
* Q2 keeps offers at the least cost among the region's offers of the *same*
  part, so ties at that minimum all qualify.
* Q4 counts order rows that have a late line of their own (a semi join).
* Q5 and Q7 count each line once.

Joins are written in the order that keeps the big side smallest: the fact
side is filtered on its own columns first (pushed into the Parquet scan),
then meets the small, filtered dimensions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.money import money, net_price
from starmart.plans.mart_queries import (
    _add_months,
    _date,
    _forecasting_revenue_change_sql,
    _pricing_summary_sql,
    asc,
    desc,
    forecasting_revenue_change,
    market_share,
    net_by_supplier,
    pricing_summary,
    profit_by_nation_year,
    returned_item_reporting,
    shipping_priority,
    total,
)
from starmart.plans.view_sql import NET_SQL, with_core
from starmart.sources.tables import read_core_view

Tables = Mapping[str, DataFrame]


def _lines_with_orders(core: Tables, line_filter=None, order_filter=None) -> DataFrame:
    """Inner join of lines and orders (a line needs its order here)."""
    li = core["lineitem"] if line_filter is None else core["lineitem"].where(line_filter)
    o = core["orders"] if order_filter is None else core["orders"].where(order_filter)
    o = o.select("o_orderkey", "o_custkey", "o_orderdate", "o_shippriority", "o_orderpriority")
    return li.join(o, li["l_orderkey"] == o["o_orderkey"])


def _orders_of(core: Tables, customers: DataFrame, order_filter=None) -> DataFrame:
    """Order keys with the given customers' columns. Orders are fewer and
    narrower than their lines, so they meet the customers first, and only
    lines of these orders go on."""
    o = core["orders"] if order_filter is None else core["orders"].where(order_filter)
    o = o.select("o_orderkey", "o_custkey")
    return o.join(customers, o["o_custkey"] == customers["c_custkey"]).drop("o_custkey", "c_custkey")


# ---------------------------------------------------------------- Q1
def core_pricing_summary(core: Tables, cutoff: str | dt.date = "1998-12-01", delta_days: int = 91) -> DataFrame:
    return pricing_summary(core["lineitem"], _date(cutoff) - dt.timedelta(days=delta_days))


CORE_PRICING_SUMMARY_SQL = with_core(_pricing_summary_sql("l_shipdate <= DATE '1998-09-01'", "lineitem"))


# ---------------------------------------------------------------- Q2
def core_minimum_cost_supplier(core: Tables, size: int = 45, type_suffix: str = "BRASS", region: str = "AFRICA",
                               k: int = 100) -> DataFrame:
    """Suppliers in a region offering a part of one size and type at that
    part's least cost among the region's offers, top k by balance."""
    r = core["region"].where(F.col("r_name") == region).select("r_regionkey")
    n = core["nation"].join(r, F.col("n_regionkey") == r["r_regionkey"]).select("n_nationkey", "n_name")
    s = core["supplier"].join(n, F.col("s_nationkey") == n["n_nationkey"])
    p = core["part"].where((F.col("p_size") == size) & F.col("p_type").endswith(F.lit(type_suffix))).select(
        "p_partkey", "p_mfgr")
    ps = core["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
    offers = ps.join(p, ps["ps_partkey"] == p["p_partkey"]).join(s, ps["ps_suppkey"] == s["s_suppkey"])
    least = F.min("ps_supplycost").over(Window.partitionBy("ps_partkey"))
    cand = offers.withColumn("least_cost", least).where(F.col("ps_supplycost") == F.col("least_cost"))
    return (
        cand.orderBy(desc("s_acctbal"), asc("n_name"), asc("s_name"), asc("p_partkey"))
        .limit(k)
        .select("s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment")
    )


CORE_MINIMUM_COST_SUPPLIER_SQL = with_core("""
SELECT s_acctbal, s_name, n_name, p_partkey, p_mfgr, s_address, s_phone, s_comment
FROM part, supplier, partsupp, nation, region
WHERE p_partkey = ps_partkey AND s_suppkey = ps_suppkey AND p_size = 45 AND p_type LIKE '%BRASS'
  AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey AND r_name = 'AFRICA'
  AND ps_supplycost = (SELECT min(ps_supplycost) FROM partsupp, supplier, nation, region
                       WHERE p_partkey = ps_partkey AND s_suppkey = ps_suppkey AND s_nationkey = n_nationkey
                         AND n_regionkey = r_regionkey AND r_name = 'AFRICA')
ORDER BY s_acctbal DESC NULLS FIRST, n_name NULLS LAST, s_name NULLS LAST, p_partkey NULLS LAST
LIMIT 100""")


# ---------------------------------------------------------------- Q3
def core_shipping_priority(core: Tables, segment: str = "AUTOMOBILE", day: str | dt.date = "1995-03-01",
                           k: int = 10) -> DataFrame:
    d = _date(day)
    lines = _lines_with_orders(core, F.col("l_shipdate") > F.lit(d), F.col("o_orderdate") < F.lit(d))
    return shipping_priority(lines, core["customer"], segment, d, k)


# ---------------------------------------------------------------- Q4
def core_order_priority_checking(core: Tables, start: str | dt.date = "1993-10-01") -> DataFrame:
    """Order rows of one quarter with at least one line received after its
    commit date, counted per priority (semi join: once per order row)."""
    s = _date(start)
    late = core["lineitem"].where(F.col("l_commitdate") < F.col("l_receiptdate")).select("l_orderkey")
    o = core["orders"].where((F.col("o_orderdate") >= F.lit(s)) & (F.col("o_orderdate") < F.lit(_add_months(s, 3))))
    o = o.join(late, o["o_orderkey"] == late["l_orderkey"], "left_semi")
    return o.groupBy("o_orderpriority").agg(F.count(F.lit(1)).alias("order_count")).orderBy(asc("o_orderpriority"))


CORE_ORDER_PRIORITY_CHECKING_SQL = with_core("""
SELECT o_orderpriority, count(*) AS order_count
FROM orders
WHERE o_orderdate >= DATE '1993-10-01' AND o_orderdate < DATE '1994-01-01'
  AND EXISTS (SELECT 1 FROM lineitem WHERE l_orderkey = o_orderkey AND l_commitdate < l_receiptdate)
GROUP BY o_orderpriority
ORDER BY o_orderpriority NULLS LAST""")


# ---------------------------------------------------------------- Q5
def core_local_supplier_volume(core: Tables, region: str = "EUROPE", start: str | dt.date = "1997-01-01") -> DataFrame:
    s = _date(start)
    r = core["region"].where(F.col("r_name") == region).select("r_regionkey")
    n = F.broadcast(core["nation"].join(F.broadcast(r), F.col("n_regionkey") == r["r_regionkey"]).select("n_nationkey", "n_name"))
    c = core["customer"].select("c_custkey", "c_nationkey")
    c = c.join(n, c["c_nationkey"] == n["n_nationkey"]).select("c_custkey", "c_nationkey", "n_name")
    sup = core["supplier"].select("s_suppkey", "s_nationkey")
    o = _orders_of(core, c, (F.col("o_orderdate") >= F.lit(s)) & (F.col("o_orderdate") < F.lit(_add_months(s, 12))))
    j = core["lineitem"].join(o, F.col("l_orderkey") == o["o_orderkey"])
    j = j.groupBy("l_suppkey", "c_nationkey", "n_name").agg(F.sum(net_price()).alias("net"))
    j = j.join(sup, (j["l_suppkey"] == sup["s_suppkey"]) & (j["c_nationkey"] == sup["s_nationkey"]))
    return j.groupBy("n_name").agg(total(F.col("net")).alias("revenue")).orderBy(desc("revenue"))


CORE_LOCAL_SUPPLIER_VOLUME_SQL = with_core(f"""
SELECT n_name, CAST(sum({NET_SQL}) AS DOUBLE) AS revenue
FROM customer, orders, lineitem, supplier, nation, region
WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey AND l_suppkey = s_suppkey
  AND c_nationkey = s_nationkey AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey
  AND r_name = 'EUROPE' AND o_orderdate >= DATE '1997-01-01' AND o_orderdate < DATE '1998-01-01'
GROUP BY n_name
ORDER BY revenue DESC NULLS FIRST""")


# ---------------------------------------------------------------- Q6
def core_forecasting_revenue_change(core: Tables, start: str | dt.date = "1996-01-01", discount: str = "0.06",
                                    quantity: int = 24) -> DataFrame:
    return forecasting_revenue_change(core["lineitem"], _date(start), discount, quantity)


CORE_FORECASTING_REVENUE_CHANGE_SQL = with_core(_forecasting_revenue_change_sql("lineitem"))


# ---------------------------------------------------------------- Q7
def core_volume_shipping(core: Tables, nation_a: str = "INDIA", nation_b: str = "SAUDI ARABIA",
                         start: str | dt.date = "1995-01-01", end: str | dt.date = "1996-12-31") -> DataFrame:
    n = core["nation"].where(F.col("n_name").isin(nation_a, nation_b)).select("n_nationkey", "n_name")
    sup = core["supplier"].join(n, F.col("s_nationkey") == n["n_nationkey"]).select(
        "s_suppkey", F.col("n_name").alias("supp_nation"))
    cust = core["customer"].join(n, F.col("c_nationkey") == n["n_nationkey"]).select(
        "c_custkey", F.col("n_name").alias("cust_nation"))
    lines = core["lineitem"].where((F.col("l_shipdate") >= F.lit(_date(start))) & (F.col("l_shipdate") <= F.lit(_date(end))))
    lines = lines.select("l_orderkey", "l_suppkey", "l_shipdate", net_price().alias("net"))
    j = net_by_supplier(lines.join(_orders_of(core, cust), F.col("l_orderkey") == F.col("o_orderkey")))
    j = j.join(sup, j["l_suppkey"] == sup["s_suppkey"])
    sn, cn = F.col("supp_nation"), F.col("cust_nation")
    j = j.where(((sn == nation_a) & (cn == nation_b)) | ((sn == nation_b) & (cn == nation_a)))
    out = j.groupBy("supp_nation", "cust_nation", "l_year").agg(
        total(F.col("net")).alias("revenue"))
    return out.orderBy(asc("supp_nation"), asc("cust_nation"), asc("l_year"))


# ---------------------------------------------------------------- Q8
def core_national_market_share(core: Tables, nation: str = "CHINA", region: str = "ASIA",
                               ptype: str = "STANDARD BURNISHED BRASS", start: str | dt.date = "1995-01-01",
                               end: str | dt.date = "1996-12-31") -> DataFrame:
    r = core["region"].where(F.col("r_name") == region).select("r_regionkey")
    n1 = F.broadcast(core["nation"].join(F.broadcast(r), F.col("n_regionkey") == r["r_regionkey"]).select(F.col("n_nationkey").alias("n1_key")))
    n2 = F.broadcast(core["nation"].select(F.col("n_nationkey").alias("n2_key"), F.col("n_name").alias("supp_nation")))
    p = core["part"].where(F.col("p_type") == ptype).select("p_partkey")
    sup = core["supplier"].join(n2, F.col("s_nationkey") == n2["n2_key"]).select("s_suppkey", "supp_nation")
    cust = core["customer"].join(n1, F.col("c_nationkey") == n1["n1_key"]).select("c_custkey")
    lines = core["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", net_price().alias("volume"))
    # The part type leaves few lines, so only those meet the orders.
    lines = lines.join(p, lines["l_partkey"] == p["p_partkey"])
    o = core["orders"].where((F.col("o_orderdate") >= F.lit(_date(start))) & (F.col("o_orderdate") <= F.lit(_date(end))))
    j = lines.join(o.select("o_orderkey", "o_custkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"))
    j = j.join(sup, j["l_suppkey"] == sup["s_suppkey"]).join(cust, j["o_custkey"] == cust["c_custkey"])
    return market_share(j.select(F.year("o_orderdate").cast("bigint").alias("o_year"), "supp_nation", "volume"), nation)


# ---------------------------------------------------------------- Q9
def core_product_type_profit(core: Tables, word: str = "thistle") -> DataFrame:
    p = core["part"].where(F.col("p_name").contains(word)).select("p_partkey")
    n = core["nation"].select("n_nationkey", F.col("n_name").alias("nation"))
    sup = core["supplier"].join(n, F.col("s_nationkey") == n["n_nationkey"]).select("s_suppkey", "nation")
    ps = core["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
    li = core["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount")
    # Lines meet parts and offers in one join, so they are shuffled once for both.
    ps = ps.join(p, ps["ps_partkey"] == p["p_partkey"])
    j = li.join(ps, (li["l_partkey"] == ps["ps_partkey"]) & (li["l_suppkey"] == ps["ps_suppkey"]))
    j = j.join(sup, j["l_suppkey"] == sup["s_suppkey"])
    o = core["orders"].select("o_orderkey", "o_orderdate")
    j = j.join(o, j["l_orderkey"] == o["o_orderkey"])
    amount = net_price() - money("ps_supplycost") * F.col("l_quantity")
    return profit_by_nation_year(
        j.select("nation", F.year("o_orderdate").cast("bigint").alias("o_year"), amount.alias("amount")))


# ---------------------------------------------------------------- Q10
def core_returned_item_reporting(core: Tables, start: str | dt.date = "1993-06-01", k: int = 20) -> DataFrame:
    s = _date(start)
    lines = _lines_with_orders(
        core, F.col("l_returnflag") == "R",
        (F.col("o_orderdate") >= F.lit(s)) & (F.col("o_orderdate") < F.lit(_add_months(s, 3))))
    return returned_item_reporting(lines, core["customer"], core["nation"], s, k)


# ---------------------------------------------------------------- jobs
def core_pricing_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_pricing_summary(read_core_view(spark, tables_dir))


def core_minimum_cost_supplier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_minimum_cost_supplier(read_core_view(spark, tables_dir))


def core_shipping_priority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_shipping_priority(read_core_view(spark, tables_dir))


def core_order_priority_checking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_order_priority_checking(read_core_view(spark, tables_dir))


def core_local_supplier_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_local_supplier_volume(read_core_view(spark, tables_dir))


def core_forecasting_revenue_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_forecasting_revenue_change(read_core_view(spark, tables_dir))


def core_volume_shipping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_volume_shipping(read_core_view(spark, tables_dir))


def core_national_market_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_national_market_share(read_core_view(spark, tables_dir))


def core_product_type_profit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_product_type_profit(read_core_view(spark, tables_dir))


def core_returned_item_reporting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_returned_item_reporting(read_core_view(spark, tables_dir))


CORE_QUERIES = {
    "q1": core_pricing_summary,
    "q2": core_minimum_cost_supplier,
    "q3": core_shipping_priority,
    "q4": core_order_priority_checking,
    "q5": core_local_supplier_volume,
    "q6": core_forecasting_revenue_change,
    "q7": core_volume_shipping,
    "q8": core_national_market_share,
    "q9": core_product_type_profit,
    "q10": core_returned_item_reporting,
}
