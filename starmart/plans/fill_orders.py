"""Sharing out each offer's stock to its open order lines, oldest order first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.view_sql import with_core
from starmart.sources.tables import read_core_view

LAST_DAY = "9999-12-31"  # for lines without an order or order date


def fill_open_orders(core: Mapping[str, DataFrame]) -> DataFrame:
    """One row per open line, with ``ahead``, the quantity of the lines served
    before it from the same part and supplier, and ``filled``, what the offer's
    stock leaves for it. Equal rows count once; a missing offer has no stock.

    Lines are served by order date, order key and line number. Quantities are
    first summed per offer and day. The running total over the days then needs
    one row a day, and only lines of the same day are put in order, so a very
    popular offer is spread over as many tasks as it has order days."""
    offer = ["l_partkey", "l_suppkey"]
    lines = core["lineitem"].distinct().where(F.col("l_linestatus") == "O").select("l_orderkey", "l_linenumber", *offer, "l_quantity")
    orders = core["orders"].select("o_orderkey", "o_orderdate").distinct()
    dated = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"], "left").select(
        *lines.columns, F.coalesce("o_orderdate", F.lit(LAST_DAY).cast("date")).alias("day"))
    stock = core["partsupp"].select(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey"), "ps_availqty").distinct()
    days = dated.groupBy(*offer, "day").agg(F.sum("l_quantity").alias("quantity"))
    earlier = F.sum("quantity").over(Window.partitionBy(*offer).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*offer, "day", F.coalesce(earlier, F.lit(0)).alias("earlier")).join(stock, offer, "left")
    same_day = F.sum("l_quantity").over(
        Window.partitionBy(*offer, "day").orderBy("l_orderkey", "l_linenumber").rowsBetween(Window.unboundedPreceding, -1))
    served = dated.withColumn("same_day", F.coalesce(same_day, F.lit(0))).join(days, [*offer, "day"])
    ahead = F.col("earlier") + F.col("same_day")
    left = F.coalesce("ps_availqty", F.lit(0)) - ahead
    return served.select(*lines.columns, ahead.alias("ahead"), F.greatest(F.least("l_quantity", left), F.lit(0)).alias("filled"))


def fill_open_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_open_orders(read_core_view(spark, tables_dir, ("lineitem", "orders", "partsupp")))


# ---------------------------------------------------------------- SQL check
FILL_OPEN_ORDERS_SQL = with_core("""
, served AS (
  SELECT l.*, coalesce(CAST(sum(l_quantity) OVER (PARTITION BY l_partkey, l_suppkey
      ORDER BY o_orderdate NULLS LAST, l_orderkey, l_linenumber ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT), 0) AS ahead
  FROM (SELECT DISTINCT * FROM lineitem) l LEFT JOIN (SELECT DISTINCT o_orderkey, o_orderdate FROM orders) ON o_orderkey = l_orderkey
  WHERE l_linestatus = 'O')
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, ahead,
  greatest(least(l_quantity, coalesce(ps_availqty, 0) - ahead), 0) AS filled
FROM served LEFT JOIN (SELECT DISTINCT ps_partkey, ps_suppkey, ps_availqty FROM partsupp) ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey""")
