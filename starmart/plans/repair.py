"""Making core fit for the mart: repeated rows count once, and rows whose
references lead nowhere are set aside."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.reports import REFERENCES
from starmart.plans.view_sql import with_core
from starmart.session import file_system, fresh_root
from starmart.sources.tables import read_core_view
from starmart.sources.warehouse import Warehouse, new_version

# Every table comes after those that it refers to.
REPAIR_ORDER = ("region", "nation", "supplier", "customer", "part", "partsupp", "orders", "lineitem")
# A line's offer stands for its part and its supplier.
IMPLIED = ("line_part", "line_supplier")


def missing_targets(wh: Warehouse, rows: DataFrame, table: str, kept: Mapping[str, DataFrame]) -> dict[str, str]:
    """For each reference of a table, the folder of a small table with the keys
    in ``rows`` that name no kept row. Only the keys are shuffled for it."""
    found = {}
    for name, child, keys, parent, parent_keys in REFERENCES:
        if child == table and name not in IMPLIED:
            given = rows.select(*[F.col(k).alias(f"_{name}_{i}") for i, k in enumerate(keys)]).dropna().distinct()
            parents = kept[parent].select(*[F.col(p).alias(f"_{name}_{i}") for i, p in enumerate(parent_keys)])
            found[name] = f"{wh.root}/repair/{name}/{new_version()}"
            given.join(parents, given.columns, "left_anti").write.parquet(found[name])
    return found


def with_broken_reference(rows: DataFrame, missing: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``broken_reference``, the first one whose key is in its
    table of missing ones, or NULL. A reference with a NULL in it is not broken."""
    broken = F.lit(None).cast("string")
    for name, _, keys, _, _ in REFERENCES:
        if name in missing:
            rows = rows.join(missing[name], reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_{name}_{i}") for i, k in enumerate(keys)]), "left")
            broken = F.coalesce(broken, F.when(F.col(f"_{name}_0").isNotNull(), F.lit(name)))
    return rows.withColumn("broken_reference", broken)


def repair_core(wh: Warehouse, core: Mapping[str, DataFrame]) -> DataFrame:
    """Write repaired copies of the core tables, and the rows set aside as
    tables of the layer ``set_aside`` with their ``broken_reference``, all or
    none. ``core`` itself does not change.

    Only kept rows count as a reference's target, so an order that is set aside
    takes its lines along. One row per table: table_name, rows_in, repeats
    (surplus copies), set_aside and rows_out. Repairing repaired tables changes
    nothing.

    Each table is shuffled and written once: kept rows and those set aside go
    to folders of their own, which are then published."""
    helpers, report, publish = [], [], []
    kept: dict[str, DataFrame] = {}
    for t in REPAIR_ORDER:
        columns = [c.name for c in schemas.columns("core", t)]
        missing = missing_targets(wh, core[t], t, kept)
        helpers += missing.values()
        once = core[t].groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        rows = with_broken_reference(once, {name: wh.spark.read.parquet(path) for name, path in missing.items()})
        seen = Observation(f"repair_{t}_{new_version()[-8:]}")
        rows = rows.observe(seen, F.coalesce(F.sum("_copies"), F.lit(0)).alias("total"), F.count("broken_reference").alias("aside"))
        rows = rows.select(*columns, "broken_reference", F.col("broken_reference").isNotNull().alias("aside"))
        written = wh.write(rows, "core", t, folders=["aside"])
        total, aside = int(seen.get["total"]), int(seen.get["aside"])
        for layer, n, value in (("core", written.rows - aside, "false"), ("set_aside", aside, "true")):
            part = replace(written, layer=layer, path=f"{written.path}/aside={value}", rows=n)
            publish.append(part if n else wh.write(wh.spark.createDataFrame([], rows.drop("aside").schema), layer, t))
        kept[t] = wh.spark.read.schema(schemas.struct("core", t)).parquet(publish[-2].path)
        report.append((t, total, total - written.rows, aside, written.rows - aside))
    wh.publish(publish)
    for path in helpers:
        fs, as_path = file_system(wh.spark, path)
        fs.delete(as_path(path), True)
    return wh.spark.createDataFrame(report, "table_name string, rows_in bigint, repeats bigint, set_aside bigint, rows_out bigint")


def repair_core_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return repair_core(Warehouse(spark, root or fresh_root(spark)), read_core_view(spark, tables_dir))


# ---------------------------------------------------------------- SQL check
def _kept_sql(table: str) -> str:
    tests = [
        f"({' OR '.join(f'c.{k} IS NULL' for k in keys)} OR EXISTS (SELECT 1 FROM kept_{parent} p WHERE "
        + " AND ".join(f"p.{p} = c.{k}" for k, p in zip(keys, parent_keys)) + "))"
        for name, child, keys, parent, parent_keys in REFERENCES if child == table and name not in IMPLIED]
    return f"kept_{table} AS (SELECT * FROM once_{table} c WHERE {' AND '.join(tests) or 'true'})"


REPAIR_CORE_SQL = with_core(
    ", " + ", ".join(f"once_{t} AS (SELECT DISTINCT * FROM {t}), {_kept_sql(t)}" for t in REPAIR_ORDER) + "\n"
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM once_{t}) AS repeats, "
        f"(SELECT count(*) FROM once_{t}) - (SELECT count(*) FROM kept_{t}) AS set_aside, (SELECT count(*) FROM kept_{t}) AS rows_out"
        for t in REPAIR_ORDER))
