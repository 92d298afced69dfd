"""The ten business answers from the mart that a refresh has just written, as
one table of cells, so that the way from delivered files to answers can be
checked or compared as a whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.plans.load import refresh
from starmart.plans.mart_queries import MART_QUERIES
from starmart.session import fresh_root
from starmart.sources.stage import read_stage_lines
from starmart.sources.warehouse import Warehouse


def cells(answer: DataFrame, query: str) -> DataFrame:
    """One row per cell of a sorted answer: query, row_no (from 1), column_name,
    and the value as ``number`` or as ``text``, dates as YYYY-MM-DD.

    Answers are short: a row per group or the first few."""
    def cell(field: T.StructField):
        number = isinstance(field.dataType, T.NumericType)
        value, none = F.col(field.name), F.lit(None)
        return F.struct(F.lit(field.name).alias("column_name"), (none if number else value).cast("string").alias("text"),
                        (value if number else none).cast("double").alias("number"))

    place = F.row_number().over(Window.orderBy("_at")).cast("bigint")
    numbered = answer.withColumn("_at", F.monotonically_increasing_id()).withColumn("row_no", place)
    return numbered.select(F.lit(query).alias("query"), "row_no", F.inline(F.array(*map(cell, answer.schema.fields))))


def answers_after_refresh(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Refresh core and mart from delivered files, then answer all ten queries
    from the stored mart. If the refresh fails, so does this."""
    refresh(wh, lines)
    mart = {t: wh.read("mart", t) for t in schemas.MART}
    return reduce(DataFrame.unionByName, [cells(answer(mart), q) for q, answer in MART_QUERIES.items()])


def answers_after_refresh_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    return answers_after_refresh(Warehouse(spark, root or fresh_root(spark)), read_stage_lines(spark, tables_dir, "h_stage_deliveries"))
