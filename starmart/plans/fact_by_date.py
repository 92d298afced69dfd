"""The order-line fact stored by order date, so that a question about one
quarter reads that quarter's files instead of the whole table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.load import build_mart_tables
from starmart.session import fresh_root
from starmart.sources.tables import read_core_view
from starmart.sources.warehouse import Warehouse

FACT = "lineitem_order_fact"


def quarter_of(date: str):
    return F.trunc(date, "quarter")


def store_fact_by_date(wh: Warehouse, core: Mapping[str, DataFrame]) -> DataFrame:
    """Replace the fact table; its rows and columns are as ever, but every file
    holds the lines of one quarter. Adaptive execution splits a large quarter
    over several files. Returns the stored table.

    Readers need not know: the smallest and largest date that Parquet keeps for
    each part of a file let Spark skip all others."""
    fact = build_mart_tables(core)["mart", FACT].withColumn("_quarter", quarter_of("o_orderdate"))
    spread = fact.hint("rebalance", "_quarter").sortWithinPartitions("_quarter", "o_orderdate")
    wh.publish([wh.write(spread, "mart", FACT, folders=["_quarter"])])
    return wh.read("mart", FACT)


def rows_read_by_quarter(fact: DataFrame) -> DataFrame:
    """Per quarter of the order date: quarter, lines, and rows_read, the rows of
    all files that a reader who asks for this quarter cannot skip."""
    date = F.col("o_orderdate")
    files = fact.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.count(date).alias("dated"),
        quarter_of(F.min(date)).alias("first"), quarter_of(F.max(date)).alias("last"))
    spans = F.when(F.col("dated") > 0, F.sequence("first", "last", F.expr("interval 3 months"))).otherwise(F.array())
    undated = F.when(F.col("dated") < F.col("n"), F.array(F.lit(None).cast("date"))).otherwise(F.array())
    held = files.select("n", F.explode(F.concat(spans, undated)).alias("_quarter")).groupBy("_quarter").agg(F.sum("n").alias("rows_read"))
    lines = fact.groupBy(quarter_of("o_orderdate").alias("quarter")).agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(held, lines["quarter"].eqNullSafe(held["_quarter"])).select("quarter", "lines", "rows_read")


def store_fact_by_date_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root or fresh_root(spark))
    return rows_read_by_quarter(store_fact_by_date(wh, read_core_view(spark, tables_dir, ("lineitem", "orders"))))
