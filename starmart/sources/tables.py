"""Typed export tables and the core and mart views over them.

The export tables (``h_region`` ... ``h_lineitem``) are typed copies of the
warehouse's raw exports: right types, but text still padded and nothing
deduplicated or checked. The *core view* strips every text value of Unicode
white space at both ends, rounds ``p_retailprice`` half away from zero to the
declared integer, and orders the columns as declared. It is a projection, so
Catalyst still prunes columns and pushes filters on untouched columns into the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import strip_ws

Tables = Mapping[str, DataFrame]


def export_path(tables_dir: str, stem: str) -> str:
    return f"{tables_dir.rstrip('/')}/{stem}.parquet"


def read_exports(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The export tables of the given core tables, keyed by core table name."""
    names = tables or tuple(schemas.CORE)
    return {t: spark.read.parquet(export_path(tables_dir, schemas.STEMS[t])) for t in names}


def _core_expr(col: schemas.Column) -> Column:
    c = F.col(col.name)
    if col.type == "string":
        return strip_ws(c).alias(col.name)
    if col.name == "p_retailprice":
        # Declared integer: round half away from zero (900.5 -> 901, -12.5 -> -13).
        return F.round(c.cast("double"), 0).cast("bigint").alias(col.name)
    return c.cast(col.spark_type).alias(col.name)


def core_table(export: DataFrame, table: str) -> DataFrame:
    """Core form of one export table: stripped text, declared types and order."""
    return export.select(*[_core_expr(c) for c in schemas.columns("core", table)])


def core_view(exports: Tables) -> dict[str, DataFrame]:
    return {t: core_table(df, t) for t, df in exports.items()}


def read_core_view(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Core view of the export tables in a folder."""
    return core_view(read_exports(spark, tables_dir, tables))

