"""Data-quality reports over the warehouse tables, and the core-versus-mart
comparison of the ten queries. Nothing is repaired or removed.

Every report is one DataFrame built from distributed aggregates; per-key
work is pre-aggregated before any shuffle, so a hot key (the supplier that
carries a tenth of all lines) becomes one row before it meets a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.compare import labelled, same_answers
from starmart.operators.mart import mart_view
from starmart.plans.core_queries import CORE_QUERIES
from starmart.plans.mart_queries import MART_QUERIES
from starmart.plans.view_sql import CORE_VIEW_CTES
from starmart.sources.tables import core_view, read_exports

Tables = Mapping[str, DataFrame]

# (check name, child table, child key columns, parent table, parent key columns)
REFERENCES = (
    ("line_order", "lineitem", ("l_orderkey",), "orders", ("o_orderkey",)),
    ("line_offer", "lineitem", ("l_partkey", "l_suppkey"), "partsupp", ("ps_partkey", "ps_suppkey")),
    ("line_part", "lineitem", ("l_partkey",), "part", ("p_partkey",)),
    ("line_supplier", "lineitem", ("l_suppkey",), "supplier", ("s_suppkey",)),
    ("order_customer", "orders", ("o_custkey",), "customer", ("c_custkey",)),
    ("offer_part", "partsupp", ("ps_partkey",), "part", ("p_partkey",)),
    ("offer_supplier", "partsupp", ("ps_suppkey",), "supplier", ("s_suppkey",)),
    ("customer_nation", "customer", ("c_nationkey",), "nation", ("n_nationkey",)),
    ("supplier_nation", "supplier", ("s_nationkey",), "nation", ("n_nationkey",)),
    ("nation_region", "nation", ("n_regionkey",), "region", ("r_regionkey",)),
)


def dangling_references(core: Tables, name: str, child: str, ckeys: tuple[str, ...], parent: str,
                        pkeys: tuple[str, ...]) -> DataFrame:
    """One row: child rows checked, and child rows whose key is NULL or has
    no parent. The child is first reduced to (key, row count)."""
    per_key = core[child].groupBy(*ckeys).agg(F.count(F.lit(1)).alias("_n"))
    parents = core[parent].select(*pkeys).distinct()
    cond = reduce(lambda a, b: a & b, [per_key[c] == parents[p] for c, p in zip(ckeys, pkeys)])
    matched = per_key.join(parents, cond, "left")
    hit = reduce(lambda a, b: a & b, [parents[p].isNotNull() for p in pkeys])
    agg = matched.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(~hit, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows"),
    )
    return labelled(agg, check_name=name, child_table=child)


def referential_integrity_report(core: Tables) -> DataFrame:
    parts = [dangling_references(core, *ref) for ref in REFERENCES]
    return reduce(DataFrame.unionByName, parts).select("check_name", "child_table", "checked_rows", "rows")


def referential_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referential_integrity_report(core_view(read_exports(spark, tables_dir)))


REFERENTIAL_INTEGRITY_REPORT_SQL = f"WITH {CORE_VIEW_CTES}\n" + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, '{child}' AS child_table, CAST(count(*) AS BIGINT) AS checked_rows, "
    f"CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
    + " AND ".join(f"p.{p} = c.{k}" for k, p in zip(ck, pk))
    + f")) AS BIGINT) AS rows FROM {child} c"
    for name, child, ck, parent, pk in REFERENCES
)

# Natural key of each export table.
NATURAL_KEYS = {
    "h_region": ("r_regionkey",),
    "h_nation": ("n_nationkey",),
    "h_supplier": ("s_suppkey",),
    "h_customer": ("c_custkey",),
    "h_part": ("p_partkey",),
    "h_partsupp": ("ps_partkey", "ps_suppkey"),
    "h_order": ("o_orderkey",),
    "h_lineitem": ("l_orderkey", "l_linenumber"),
}


def repeated_rows(df: DataFrame, table_name: str, key: tuple[str, ...]) -> DataFrame:
    """One row: rows, distinct whole rows, distinct keys, and keys held by two
    or more different rows. Rows are first reduced to (distinct row, count)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    per_key = per_row.groupBy(*key).agg(F.sum("_m").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    agg = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(F.col("_distinct") > 1, 1)).cast("bigint").alias("conflicting_keys"),
    )
    return labelled(agg, table_name=table_name)


def repeated_rows_report(exports: Tables) -> DataFrame:
    """Repeats in the export tables as stored (nothing stripped)."""
    parts = [repeated_rows(exports[schemas.TABLE_OF_STEM[stem]], stem, key) for stem, key in NATURAL_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def repeated_rows_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_rows_report(read_exports(spark, tables_dir))


REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{stem}' AS table_name, CAST((SELECT count(*) FROM {stem}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {stem})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {stem})) AS BIGINT) AS distinct_keys, "
    f"CAST((SELECT count(*) FROM (SELECT {', '.join(key)} FROM (SELECT DISTINCT * FROM {stem}) "
    f"GROUP BY {', '.join(key)} HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys"
    for stem, key in NATURAL_KEYS.items()
)


def compare_core_and_mart_answers(core: Tables, mart: Tables | None = None) -> DataFrame:
    """For Q1-Q10 with default parameters: row counts on both layers and
    whether the answers hold the same multiset of rows (doubles equal within
    1e-9 of their size, column names aside)."""
    mart = mart or mart_view(core)
    parts = []
    for q in MART_QUERIES:
        d = same_answers(MART_QUERIES[q](mart), CORE_QUERIES[q](core))
        parts.append(d.select(
            F.lit(q).alias("query"), F.col("rows_left").alias("mart_rows"), F.col("rows_right").alias("core_rows"), "same"))
    return reduce(DataFrame.unionByName, parts)


def compare_core_and_mart_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_core_and_mart_answers(core_view(read_exports(spark, tables_dir)))
