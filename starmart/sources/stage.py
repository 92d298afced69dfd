"""The stage: delivered export files, held as a table of text lines.

One row per text line of a delivered file: ``file_name`` (a path such as
``stage/batch_0001/h_order_1.csv`` or ``raw/batch_0001/h_order.dsv``),
``line_no`` (from 1; line 1 is the header), ``line`` and ``arrived_at``.
A file may be delivered more than once under the same name; a load uses the
latest delivery of each name. Raw exports (``.dsv`` under ``raw/``) are pipe
delimited with decimal commas; staged files (``.csv`` under ``stage/``) are
semicolon delimited with decimal points.

Which delivery of a file is its latest is worked out first, from the names and
times alone. That list is small, so it goes to the lines, and the lines
themselves never shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import split_fields
from starmart.sources.tables import export_path

STAGE_SEP = ";"
RAW_SEP = "|"
STRETCH = 1 << 20  # lines of a file that are joined together


def read_stage_lines(spark: SparkSession, tables_dir: str, table: str = "h_stage_files") -> DataFrame:
    """The stage line table kept beside the export tables."""
    return spark.read.parquet(export_path(tables_dir, table))


def base_name(file_name: Column | str = "file_name") -> Column:
    """Last part of a file path."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/]*)$", 1)


def batch_folder(file_name: Column | str = "file_name") -> Column:
    """Folder of a file below its area (``raw/`` or ``stage/``)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^(?:.*/)?(?:raw|stage)/(.*)/[^/]*$", 1)


def pattern_regex(pattern: str) -> str:
    """Anchored regular expression of a load pattern: '[0-9]' is one digit
    and every other character matches itself, case-sensitive."""
    parts = pattern.split("[0-9]")
    return "^" + r"\d".join(re.escape(p) for p in parts) + "$"


def in_area(area: str, file_name: str = "file_name") -> Column:
    c = F.col(file_name)
    return c.startswith(area + "/") | c.contains("/" + area + "/")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, arrived_at, lines): the latest delivery of each file name
    with its line count, header included."""
    per_delivery = lines.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("lines"))
    latest = per_delivery.groupBy("file_name").agg(
        F.max_by(F.struct("arrived_at", "lines"), "arrived_at").alias("d"))
    return latest.select("file_name", F.col("d.arrived_at").alias("arrived_at"), F.col("d.lines").alias("lines"))


def latest_lines(lines: DataFrame, listed: int = 100_000) -> DataFrame:
    """Only the lines of each file name's latest delivery.

    The deliveries are listed in a job of their own. Up to ``listed`` files the
    list is broadcast. A longer one is joined by file and stretch of lines, so
    that no large file ends up in one task."""
    latest = lines.groupBy(F.col("file_name").alias("_name")).agg(F.max("arrived_at").alias("_at"), F.max("line_no").alias("_lines"))
    same = (F.col("file_name") == F.col("_name")) & F.col("arrived_at").eqNullSafe(F.col("_at"))
    found = latest.drop("_lines").limit(listed + 1).collect()
    if len(found) <= listed:
        few = lines.sparkSession.createDataFrame(found, latest.drop("_lines").schema)
        return lines.join(F.broadcast(few), same, "left_semi")
    stretches = latest.withColumn("_at_line", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("_lines") / STRETCH))))
    return lines.join(stretches, same & (F.floor(F.col("line_no") / STRETCH) == F.col("_at_line")), "left_semi")


def core_table_of(file_name: str = "file_name") -> Column:
    """The core table whose load pattern a file name matches, or NULL."""
    tag = F.lit(None).cast("string")
    for table, pattern in schemas.LOAD_PATTERNS.items():
        tag = F.when(base_name(file_name).rlike(pattern_regex(pattern)), F.lit(table)).otherwise(tag)
    return tag


def select_stage_files(lines: DataFrame, pattern: str = "h_lineitem_[0-9].csv") -> DataFrame:
    """Staged files whose last name part matches a load pattern, as
    (file_name, lines, arrived_at) of their latest delivery."""
    picked = lines.where(in_area("stage") & base_name().rlike(pattern_regex(pattern)))
    return latest_deliveries(picked).select("file_name", "lines", "arrived_at")


def stage_rows(lines: DataFrame, pattern: str) -> DataFrame:
    """Data lines of the staged files matching a pattern (latest delivery of
    each name), parsed into fields: (file_name, line_no, arrived_at, fields)."""
    picked = lines.where(in_area("stage") & base_name().rlike(pattern_regex(pattern)))
    data = latest_lines(picked).where(F.col("line_no") > 1)
    return data.select("file_name", "line_no", "arrived_at", split_fields("line", STAGE_SEP).alias("fields"))


def stem_stage_pattern(stem: str) -> str:
    """Regular expression of the staged file names of one stem:
    ``<stem>.csv`` or ``<stem>_<digits>.csv``."""
    return "^" + re.escape(stem) + r"(_\d+)?\.csv$"


def read_stage_csv(lines: DataFrame, stem: str = "h_order") -> DataFrame:
    """Staged semicolon CSV lines of one stem as (file_name, line_no, fields)."""
    picked = lines.where(in_area("stage") & base_name().rlike(stem_stage_pattern(stem)))
    data = latest_lines(picked).where(F.col("line_no") > 1)
    return data.select("file_name", "line_no", split_fields("line", STAGE_SEP).alias("fields"))


def raw_rows(lines: DataFrame, stem: str | None = None, well_formed: bool = False) -> DataFrame:
    """Raw export data lines, parsed: (file_name, line_no, arrived_at, stem,
    n_fields, header_fields, header, fields). ``header_fields`` is the field
    count of the file's own header line. With ``well_formed``, only lines
    with as many fields as their header; that test is part of the join to
    the headers (one row per file, so they go to the lines), so the line is tokenised once rather than again inside a
    pushed-down filter."""
    name_rx = (r"^" + re.escape(stem) + r"\.dsv$") if stem else r"\.dsv$"
    picked = latest_lines(lines.where(in_area("raw") & F.col("file_name").endswith(".dsv") & base_name().rlike(name_rx)))
    data = picked.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "arrived_at",
        F.regexp_extract(base_name(), r"^(.*)\.dsv$", 1).alias("stem"),
        split_fields("line", RAW_SEP).alias("fields"),
    )
    headers = F.broadcast(raw_headers(lines, stem).select(
        F.col("file_name").alias("_hname"), F.size("header").alias("header_fields"), "header"))
    cond = data["file_name"] == headers["_hname"]
    if well_formed:
        out = data.join(headers, cond & (F.size(data["fields"]) == headers["header_fields"]), "inner")
    else:
        out = data.join(headers, cond, "left")
    return out.select("file_name", "line_no", "arrived_at", "stem", F.size("fields").cast("bigint").alias("n_fields"),
                      "header_fields", "header", "fields")


def read_raw_export(lines: DataFrame, stem: str = "h_lineitem") -> DataFrame:
    """Raw pipe-delimited data lines of one stem as (file_name, line_no,
    n_fields, fields); text is kept as delivered."""
    return raw_rows(lines, stem).select("file_name", "line_no", "n_fields", "fields")


def raw_headers(lines: DataFrame, stem: str | None = None) -> DataFrame:
    """Header fields of each raw export (latest delivery): (file_name, stem,
    header)."""
    name_rx = (r"^" + re.escape(stem) + r"\.dsv$") if stem else r"\.dsv$"
    heads = lines.where((F.col("line_no") == 1) & in_area("raw") & F.col("file_name").endswith(".dsv") & base_name().rlike(name_rx))
    latest = heads.groupBy("file_name").agg(F.max_by("line", "arrived_at").alias("line"))
    return latest.select("file_name", F.regexp_extract(base_name(), r"^(.*)\.dsv$", 1).alias("stem"),
                         split_fields("line", RAW_SEP).alias("header"))
