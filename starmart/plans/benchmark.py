"""Timing the ten queries on both layers after a refresh.

The warehouse is refreshed from the export tables (core written from the core
view, mart rebuilt from the written core), then each query runs on the
written core and on the written mart at two compute sizes. A compute size is
the number of shuffle partitions the session uses (the knob that spreads a
query over more or fewer tasks); on a cluster it would go with the number of
executors. Each run is timed around one action that computes the whole
result and writes it nowhere (the ``noop`` sink), so nothing is collected.

Most queries join many lines to few orders or parts. While they run, Spark
may filter the lines by a Bloom filter of the other side's keys before it
shuffles them; by default it does so only for tables over 10 GB.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.conform import checked
from starmart.plans.core_queries import CORE_QUERIES
from starmart.plans.load import reload_mart
from starmart.plans.mart_queries import MART_QUERIES
from starmart.session import fresh_root
from starmart.sources.tables import read_core_view
from starmart.sources.warehouse import Warehouse

# A filter has 4 MB, enough for several million keys; more keys only let more
# lines pass. It is made for tables of 32 MB or more, whose joins shuffle.
_BLOOM = "spark.sql.optimizer.runtime.bloomFilter"
FILTERED_JOINS = {
    f"{_BLOOM}.enabled": "true",
    f"{_BLOOM}.applicationSideScanSizeThreshold": "32m",
    f"{_BLOOM}.creationSideThreshold": "1t",
    f"{_BLOOM}.numBits": str(1 << 25),
    f"{_BLOOM}.expectedNumItems": "8000000",
    f"{_BLOOM}.maxNumItems": "8000000",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a block."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def sizes_of(spark: SparkSession) -> dict[str, int]:
    """Shuffle partitions of the two runs: one and three for each core of the cluster."""
    cores = spark.sparkContext.defaultParallelism
    return {"small": cores, "large": 3 * cores}


def refresh_from_exports(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Write the core tables from the export tables, then rebuild the mart."""
    core = read_core_view(spark, tables_dir)
    wh.replace({("core", t): checked(df, "core", t) for t, df in core.items()})
    reload_mart(wh)


def time_queries(spark: SparkSession, wh: Warehouse, sizes: dict[str, int] | None = None) -> DataFrame:
    """(query, layer, size, shuffle_partitions, seconds) per run."""
    core = {t: wh.read("core", t) for t in schemas.CORE}
    mart = {t: wh.read("mart", t) for t in schemas.MART}
    results = []
    for size, partitions in (sizes or sizes_of(spark)).items():
        with settings(spark, {**FILTERED_JOINS, "spark.sql.shuffle.partitions": str(partitions)}):
            for layer, queries, tables in (("core", CORE_QUERIES, core), ("mart", MART_QUERIES, mart)):
                for q, fn in queries.items():
                    df = fn(tables)
                    t = time.perf_counter()
                    df.write.format("noop").mode("overwrite").save()
                    seconds = time.perf_counter() - t
                    results.append((q, layer, size, partitions, seconds))
    return spark.createDataFrame(
        results, "query string, layer string, size string, shuffle_partitions int, seconds double")


def benchmark_all_queries_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root or fresh_root(spark))
    refresh_from_exports(spark, tables_dir, wh)
    return time_queries(spark, wh)
