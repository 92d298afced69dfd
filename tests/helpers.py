"""Building small stage line tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas

LINES = "file_name string, line_no bigint, line string, arrived_at timestamp_ntz"


def stage_file(name: str, table: str, rows: list[str], at: dt.datetime = dt.datetime(2026, 1, 10), sep: str = ";"):
    """Lines of one delivered file: the header, then the given data lines."""
    header = sep.join(c.name for c in schemas.columns("core", table))
    return [(name, i + 1, text, at) for i, text in enumerate([header] + rows)]


def lines_df(spark: SparkSession, *files: list) -> DataFrame:
    return spark.createDataFrame([r for f in files for r in f], LINES)
