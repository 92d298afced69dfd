"""Questions 11 to 22 of the public TPC-H benchmark on the core tables, answered
in one job as a table of cells.

The questions stand here as SQL, as the benchmark's specification states them,
with its validation parameters except for the nation of 11 and 20, the fraction
of 11, the quantity of 18 and the colour of 20. Money is summed in decimals,
so that comparisons with a sum or a maximum are exact. Rows that tie are put
in order of their columns; NULL sorts above every value.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.answers import cells
from starmart.sources.tables import read_core_view

STOCK_VALUE = "sum(CAST(ps_supplycost AS DECIMAL(15,2)) * ps_availqty)"
NET = "CAST(l_extendedprice AS DECIMAL(15,2)) * (1 - CAST(l_discount AS DECIMAL(4,2)))"
REVENUE_BY_SUPPLIER = f"""(SELECT l_suppkey AS supplier_no, sum({NET}) AS total_revenue FROM {{lineitem}}
  WHERE l_shipdate >= DATE '1996-01-01' AND l_shipdate < DATE '1996-04-01' GROUP BY l_suppkey)"""

QUESTIONS = {
    "q11": f"""
SELECT ps_partkey, {STOCK_VALUE} AS value
FROM {{partsupp}}, {{supplier}}, {{nation}}
WHERE ps_suppkey = s_suppkey AND s_nationkey = n_nationkey AND n_name = 'SAUDI ARABIA'
GROUP BY ps_partkey
HAVING {STOCK_VALUE} > (
  SELECT {STOCK_VALUE} * 0.0001 FROM {{partsupp}}, {{supplier}}, {{nation}}
  WHERE ps_suppkey = s_suppkey AND s_nationkey = n_nationkey AND n_name = 'SAUDI ARABIA')
ORDER BY value DESC NULLS FIRST, ps_partkey""",
    "q12": """
SELECT l_shipmode,
  sum(CASE WHEN o_orderpriority = '1-URGENT' OR o_orderpriority = '2-HIGH' THEN 1 ELSE 0 END) AS high_line_count,
  sum(CASE WHEN o_orderpriority <> '1-URGENT' AND o_orderpriority <> '2-HIGH' THEN 1 ELSE 0 END) AS low_line_count
FROM {orders}, {lineitem}
WHERE o_orderkey = l_orderkey AND l_shipmode IN ('MAIL', 'SHIP') AND l_commitdate < l_receiptdate
  AND l_shipdate < l_commitdate AND l_receiptdate >= DATE '1994-01-01' AND l_receiptdate < DATE '1995-01-01'
GROUP BY l_shipmode
ORDER BY l_shipmode NULLS LAST""",
    "q13": """
SELECT c_count, count(*) AS custdist
FROM (SELECT c_custkey, count(o_orderkey) AS c_count
  FROM {customer} LEFT JOIN {orders} ON c_custkey = o_custkey AND o_comment NOT LIKE '%special%requests%'
  GROUP BY c_custkey) AS c_orders
GROUP BY c_count
ORDER BY custdist DESC, c_count DESC""",
    "q14": f"""
SELECT CAST(100 * sum(CASE WHEN p_type LIKE 'PROMO%' THEN {NET} ELSE 0 END) AS DOUBLE) / CAST(sum({NET}) AS DOUBLE) AS promo_revenue
FROM {{lineitem}}, {{part}}
WHERE l_partkey = p_partkey AND l_shipdate >= DATE '1995-09-01' AND l_shipdate < DATE '1995-10-01'""",
    "q15": f"""
SELECT s_suppkey, s_name, s_address, s_phone, total_revenue
FROM {{supplier}}, {REVENUE_BY_SUPPLIER} AS revenue
WHERE s_suppkey = supplier_no AND total_revenue = (SELECT max(total_revenue) FROM {REVENUE_BY_SUPPLIER} AS revenue)
ORDER BY s_suppkey, s_name NULLS LAST, s_address NULLS LAST, s_phone NULLS LAST""",
    "q16": """
SELECT p_brand, p_type, p_size, count(DISTINCT ps_suppkey) AS supplier_cnt
FROM {partsupp}, {part}
WHERE p_partkey = ps_partkey AND p_brand <> 'Brand#45' AND p_type NOT LIKE 'MEDIUM POLISHED%'
  AND p_size IN (49, 14, 23, 45, 19, 3, 36, 9)
  AND ps_suppkey NOT IN (SELECT s_suppkey FROM {supplier} WHERE s_comment LIKE '%Customer%Complaints%')
GROUP BY p_brand, p_type, p_size
ORDER BY supplier_cnt DESC, p_brand NULLS LAST, p_type NULLS LAST, p_size NULLS LAST""",
    "q17": """
SELECT CAST(sum(CAST(l_extendedprice AS DECIMAL(15,2))) AS DOUBLE) / 7.0E0 AS avg_yearly
FROM {lineitem}, {part}
WHERE p_partkey = l_partkey AND p_brand = 'Brand#23' AND p_container = 'MED BOX'
  AND l_quantity < (SELECT 0.2 * avg(l_quantity) FROM {lineitem} WHERE l_partkey = p_partkey)""",
    "q18": """
SELECT c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice, sum(l_quantity) AS sum_quantity
FROM {customer}, {orders}, {lineitem}
WHERE o_orderkey IN (SELECT l_orderkey FROM {lineitem} GROUP BY l_orderkey HAVING sum(l_quantity) > 250)
  AND c_custkey = o_custkey AND o_orderkey = l_orderkey
GROUP BY c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice
ORDER BY o_totalprice DESC NULLS FIRST, o_orderdate NULLS LAST, c_name NULLS LAST, c_custkey, o_orderkey
LIMIT 100""",
    "q19": f"""
SELECT sum({NET}) AS revenue
FROM {{lineitem}}, {{part}}
WHERE p_partkey = l_partkey AND l_shipmode IN ('AIR', 'AIR REG') AND l_shipinstruct = 'DELIVER IN PERSON' AND (
  (p_brand = 'Brand#12' AND p_container IN ('SM CASE', 'SM BOX', 'SM PACK', 'SM PKG')
    AND l_quantity BETWEEN 1 AND 11 AND p_size BETWEEN 1 AND 5)
  OR (p_brand = 'Brand#23' AND p_container IN ('MED BAG', 'MED BOX', 'MED PKG', 'MED PACK')
    AND l_quantity BETWEEN 10 AND 20 AND p_size BETWEEN 1 AND 10)
  OR (p_brand = 'Brand#34' AND p_container IN ('LG CASE', 'LG BOX', 'LG PACK', 'LG PKG')
    AND l_quantity BETWEEN 20 AND 30 AND p_size BETWEEN 1 AND 15))""",
    "q20": """
SELECT s_name, s_address
FROM {supplier}, {nation}
WHERE s_suppkey IN (
    SELECT ps_suppkey FROM {partsupp}
    WHERE ps_partkey IN (SELECT p_partkey FROM {part} WHERE p_name LIKE 'thistle%')
      AND ps_availqty > (SELECT 0.5 * sum(l_quantity) FROM {lineitem} WHERE l_partkey = ps_partkey AND l_suppkey = ps_suppkey
        AND l_shipdate >= DATE '1994-01-01' AND l_shipdate < DATE '1995-01-01'))
  AND s_nationkey = n_nationkey AND n_name = 'SAUDI ARABIA'
ORDER BY s_name NULLS LAST, s_address NULLS LAST""",
    "q21": """
SELECT s_name, count(*) AS numwait
FROM {supplier}, {lineitem} AS l1, {orders}, {nation}
WHERE s_suppkey = l1.l_suppkey AND o_orderkey = l1.l_orderkey AND o_orderstatus = 'F' AND l1.l_receiptdate > l1.l_commitdate
  AND EXISTS (SELECT 1 FROM {lineitem} AS l2 WHERE l2.l_orderkey = l1.l_orderkey AND l2.l_suppkey <> l1.l_suppkey)
  AND NOT EXISTS (SELECT 1 FROM {lineitem} AS l3 WHERE l3.l_orderkey = l1.l_orderkey AND l3.l_suppkey <> l1.l_suppkey
    AND l3.l_receiptdate > l3.l_commitdate)
  AND s_nationkey = n_nationkey AND n_name = 'SAUDI ARABIA'
GROUP BY s_name
ORDER BY numwait DESC, s_name NULLS LAST
LIMIT 100""",
    "q22": """
SELECT cntrycode, count(*) AS numcust, sum(CAST(c_acctbal AS DECIMAL(15,2))) AS totacctbal
FROM (SELECT substring(c_phone, 1, 2) AS cntrycode, c_acctbal FROM {customer}
  WHERE substring(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17')
    AND c_acctbal > (SELECT CAST(sum(CAST(c_acctbal AS DECIMAL(15,2))) AS DOUBLE) / count(c_acctbal) FROM {customer}
      WHERE c_acctbal > 0.00 AND substring(c_phone, 1, 2) IN ('13', '31', '23', '29', '30', '18', '17'))
    AND NOT EXISTS (SELECT 1 FROM {orders} WHERE o_custkey = c_custkey)) AS custsale
GROUP BY cntrycode
ORDER BY cntrycode NULLS LAST""",
}


def more_questions(core: Mapping[str, DataFrame]) -> DataFrame:
    """One row per cell of each answer: query, row_no, column_name, text, number."""
    spark = core["lineitem"].sparkSession
    answers = [cells(spark.sql(sql, **{t: df for t, df in core.items() if f"{{{t}}}" in sql}), q) for q, sql in QUESTIONS.items()]
    return reduce(DataFrame.unionByName, answers)


def more_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = ("nation", "supplier", "customer", "part", "partsupp", "orders", "lineitem")
    return more_questions(read_core_view(spark, tables_dir, tables))
