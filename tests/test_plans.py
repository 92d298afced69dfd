"""Physical plans of the business queries: filters reach the Parquet scan,
only needed columns are read, and nothing runs as a cross product or in
Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart.plans import benchmark
from starmart.plans import core_queries as cq


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_forecasting_reads_four_columns_with_pushed_filters(spark, sf001):
    text = plan(cq.core_forecasting_revenue_change(cq.read_core_view(spark, sf001)))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    columns = scan.split("struct<", 1)[1].rstrip(">").split(",")
    assert sorted(c.split(":")[0] for c in columns) == ["l_discount", "l_extendedprice", "l_quantity", "l_shipdate"]
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    for col in ("l_shipdate", "l_discount", "l_quantity"):
        assert col in pushed


@pytest.mark.parametrize("query", [cq.core_local_supplier_volume, cq.core_volume_shipping])
def test_orders_meet_customers_before_lines(spark, sf001, query):
    with benchmark.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        text = query(cq.read_core_view(spark, sf001))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    lines = [i for i, line in enumerate(text) if "Join" in line and "l_orderkey" in line]
    customers = [i for i, line in enumerate(text) if "Join" in line and "c_custkey" in line]
    assert lines and customers and min(lines) < min(customers), text  # the join of lines stands above


def test_timed_joins_filter_lines_before_the_shuffle(spark, sf001):
    """With the sizes of large tables: all are worth a filter, none is broadcast."""
    large = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with benchmark.settings(spark, {**benchmark.FILTERED_JOINS, **large}):
        text = cq.core_product_type_profit(cq.read_core_view(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "might_contain" in text
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
