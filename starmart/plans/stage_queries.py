"""Inspecting and checking delivered files before they load.

* ``select_stage_files``       staged files a load pattern picks, latest delivery.
* ``read_stage_csv``           staged lines of one stem as text fields.
* ``read_raw_export``          raw export lines of one stem as text fields.
* ``strip_string_padding``     raw fields without surrounding white space.
* ``normalize_decimal_comma``  raw numeric fields with decimal points.
* ``parse_short_dates``        DD.MM.YY texts of staged date columns as dates.
* ``raw_line_rejects``         raw lines that cannot load, with the first rule broken.
* ``schema_violation_report``  staged values breaking type, NOT NULL or length, per column.

Jobs over several stems read the lines once and look each line's declared
columns up by its table, so the expressions stay small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import decimal_comma, parse_short_date, strip_ws
from starmart.operators.conform import column_violations, first_rule, line_flags
from starmart.plans.stage_sql import convert_sql, fields_sql, pattern_sql, picked_lines_sql
from starmart.plans.view_sql import WHITESPACE_SQL
from starmart.sources import stage as st


# ---------------------------------------------------------------- selection and parsing
def select_stage_files_job(spark: SparkSession, tables_dir: str, pattern: str = "h_lineitem_[0-9].csv") -> DataFrame:
    return st.select_stage_files(st.read_stage_lines(spark, tables_dir), pattern)


SELECT_STAGE_FILES_SQL = f"""
SELECT file_name, lines, arrived_at FROM (
  SELECT file_name, arrived_at, count(*) AS lines,
         row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC) AS rn
  FROM h_stage_files
  WHERE regexp_matches(file_name, '(^|/)stage/')
    AND regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), '{pattern_sql("h_lineitem_[0-9].csv")}')
  GROUP BY file_name, arrived_at)
WHERE rn = 1"""


def read_stage_csv_job(spark: SparkSession, tables_dir: str, stem: str = "h_order") -> DataFrame:
    return st.read_stage_csv(st.read_stage_lines(spark, tables_dir), stem)


READ_STAGE_CSV_SQL = (
    f"SELECT file_name, line_no, {fields_sql('line', ';')} AS fields "
    f"FROM {picked_lines_sql('^h_order(_\\d+)?\\.csv$')}"
)


def read_raw_export_job(spark: SparkSession, tables_dir: str, stem: str = "h_lineitem") -> DataFrame:
    return st.read_raw_export(st.read_stage_lines(spark, tables_dir), stem)


def _raw_sql(stem: str) -> str:
    """Raw data lines of one stem with their fields and the header's field count."""
    lines = picked_lines_sql(f"^{stem}\\.dsv$", area="raw").replace("WHERE s.line_no > 1", "")
    parsed = f"(SELECT file_name, line_no, {fields_sql('line', '|')} AS fields FROM {lines})"
    return (
        f"(SELECT d.file_name, d.line_no, CAST(len(d.fields) AS BIGINT) AS n_fields, len(h.fields) AS header_fields,"
        f" d.fields FROM {parsed} d LEFT JOIN {parsed} h ON h.file_name = d.file_name AND h.line_no = 1"
        f" WHERE d.line_no > 1)"
    )


READ_RAW_EXPORT_SQL = f"SELECT file_name, line_no, n_fields, fields FROM {_raw_sql('h_lineitem')}"


# ---------------------------------------------------------------- cleaning
def _well_formed_raw(lines: DataFrame, stem: str) -> DataFrame:
    return st.raw_rows(lines, stem, well_formed=True)


def strip_string_padding(lines: DataFrame, stem: str = "h_lineitem") -> DataFrame:
    """Every raw field of a stem's well-formed lines without white space at
    either end; inner white space, case and NULLs are kept."""
    rows = _well_formed_raw(lines, stem)
    return rows.select("file_name", "line_no", F.transform("fields", strip_ws).alias("fields"))


def normalize_decimal_comma(lines: DataFrame, stem: str = "h_lineitem") -> DataFrame:
    """Decimal commas turned into points in the numeric fields (per the
    stem's declared column types) of a stem's well-formed raw lines."""
    table = schemas.TABLE_OF_STEM[stem]
    numeric = [i for i, c in enumerate(schemas.columns("core", table)) if c.type in ("bigint", "double")]
    rows = _well_formed_raw(lines, stem)
    fixed = F.transform("fields", lambda x, i: F.when(i.isin(numeric), decimal_comma(x)).otherwise(x))
    return rows.select("file_name", "line_no", fixed.alias("fields"))


def strip_string_padding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_string_padding(st.read_stage_lines(spark, tables_dir))


def normalize_decimal_comma_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_decimal_comma(st.read_stage_lines(spark, tables_dir))


STRIP_STRING_PADDING_SQL = (
    f"SELECT file_name, line_no, list_transform(fields, lambda f: trim(f, {WHITESPACE_SQL})) AS fields "
    f"FROM {_raw_sql('h_lineitem')} WHERE n_fields = header_fields"
)

_LINEITEM_NUMERIC = [i + 1 for i, c in enumerate(schemas.columns("core", "lineitem")) if c.type in ("bigint", "double")]
NORMALIZE_DECIMAL_COMMA_SQL = (
    "SELECT file_name, line_no, list_transform(fields, lambda f, i: CASE WHEN i IN ("
    + ", ".join(str(i) for i in _LINEITEM_NUMERIC)
    + f") THEN replace(f, ',', '.') ELSE f END) AS fields FROM {_raw_sql('h_lineitem')} WHERE n_fields = header_fields"
)


# ---------------------------------------------------------------- dates
DATE_COLUMNS = {
    "h_lineitem": ("l_shipdate", "l_commitdate", "l_receiptdate"),
    "h_order": ("o_orderdate",),
}


def parse_short_dates(lines: DataFrame, pivot: int = 70) -> DataFrame:
    """One row per (staged line, date column) of lineitem and orders: the
    text, its date (NULL if NULL or invalid) and whether it is valid."""
    parts = []
    for stem, names in DATE_COLUMNS.items():
        cols = [c.name for c in schemas.columns("core", schemas.TABLE_OF_STEM[stem])]
        rows = st.read_stage_csv(lines, stem)
        cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.get(F.col("fields"), F.lit(cols.index(n))).alias("text"))
                          for n in names])
        parts.append(rows.select("file_name", "line_no", F.inline(cells)))
    cells = reduce(DataFrame.unionByName, parts)
    value = parse_short_date(F.col("text"), pivot)
    return cells.select("file_name", "line_no", "column_name", "text", value.alias("value"),
                        (F.col("text").isNull() | value.isNotNull()).alias("valid"))


def parse_short_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_short_dates(st.read_stage_lines(spark, tables_dir))


def _dates_sql() -> str:
    parts = []
    for stem, names in DATE_COLUMNS.items():
        cols = [c.name for c in schemas.columns("core", schemas.TABLE_OF_STEM[stem])]
        rows = (f"(SELECT file_name, line_no, {fields_sql('line', ';')} AS fields "
                f"FROM {picked_lines_sql(f'^{stem}(_\\d+)?\\.csv$')})")
        for n in names:
            parts.append(f"SELECT file_name, line_no, '{n}' AS column_name, fields[{cols.index(n) + 1}] AS text FROM {rows}")
    value = convert_sql("text", schemas.Column("d", "date"))
    return (f"SELECT file_name, line_no, column_name, text, {value} AS value, "
            f"(text IS NULL OR {value} IS NOT NULL) AS valid FROM ({' UNION ALL '.join(parts)})")


PARSE_SHORT_DATES_SQL = _dates_sql()


# ---------------------------------------------------------------- rejects and violations
def raw_line_rejects(lines: DataFrame, pivot: int = 70) -> DataFrame:
    """Raw data lines of all stems that cannot load, with the first rule each
    breaks, checked after cleaning against the stem's declared columns, in
    one pass over the raw lines."""
    rows = st.raw_rows(lines).select("file_name", "line_no", "stem", "header_fields", "fields")
    table = _table_of_stem(F.col("stem"))
    flags = line_flags(rows, table, keep=("file_name", "line_no"), pivot=pivot, clean=True,
                       expected_fields=F.col("header_fields"))
    out = flags.select("file_name", "line_no", first_rule(flags).alias("reason"))
    return out.where(F.col("reason").isNotNull())


def _table_of_stem(stem: Column) -> Column:
    pairs = []
    for s_, t in schemas.TABLE_OF_STEM.items():
        pairs += [F.lit(s_), F.lit(t)]
    return F.try_element_at(F.create_map(*pairs), stem)


def _table_of_file() -> Column:
    """The core table whose load pattern picks a staged file, or NULL."""
    tag = None
    for table, pattern in schemas.LOAD_PATTERNS.items():
        cond = st.base_name().rlike(st.pattern_regex(pattern))
        tag = F.when(cond, F.lit(table)) if tag is None else tag.when(cond, F.lit(table))
    return tag


def raw_line_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_line_rejects(st.read_stage_lines(spark, tables_dir))


def _reason_sql(table: str, fields: str, header: str) -> str:
    cols = schemas.columns("core", table)
    texts = [f"{fields}[{i + 1}]" for i in range(len(cols))]
    typed = [convert_sql(t, c) for t, c in zip(texts, cols)]
    value_bad = " OR ".join(f"({t} IS NOT NULL AND {v} IS NULL)" for t, v, c in zip(texts, typed, cols)
                            if c.type != "string") or "FALSE"
    null_bad = " OR ".join(f"{v} IS NULL" for v, c in zip(typed, cols) if not c.nullable) or "FALSE"
    long_bad = " OR ".join(f"length({v}) > {c.max_length}" for v, c in zip(typed, cols) if c.max_length) or "FALSE"
    return (f"CASE WHEN len({fields}) <> {len(cols)} OR len({fields}) <> {header} THEN 'field_count' "
            f"WHEN {value_bad} THEN 'bad_value' WHEN {null_bad} THEN 'null_required' "
            f"WHEN {long_bad} THEN 'too_long' END")


def _raw_rejects_sql() -> str:
    parts = []
    for table, stem in schemas.STEMS.items():
        numeric = [i + 1 for i, c in enumerate(schemas.columns("core", table)) if c.type in ("bigint", "double")]
        clean = (f"list_transform(fields, lambda f, i: CASE WHEN i IN ({', '.join(map(str, numeric)) or 0}) "
                 f"THEN replace(trim(f, {WHITESPACE_SQL}), ',', '.') ELSE trim(f, {WHITESPACE_SQL}) END)")
        parts.append(
            f"SELECT file_name, line_no, {_reason_sql(table, 'cf', 'header_fields')} AS reason "
            f"FROM (SELECT file_name, line_no, header_fields, {clean} AS cf FROM {_raw_sql(stem)})")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE reason IS NOT NULL"


RAW_LINE_REJECTS_SQL = _raw_rejects_sql()


def schema_violation_report(spark: SparkSession, lines: DataFrame, pivot: int = 70) -> DataFrame:
    """Per core table and column: staged values that are NULL in a NOT NULL
    column, do not convert, or are too long; lines with the wrong field
    count are counted once per table under column '*'. Every declared column
    appears, zeros kept. One pass over the staged lines of all tables; each
    line becomes one row of flags per column, aggregated map-side before
    the shuffle."""
    picked = lines.where(st.in_area("stage")).withColumn("_tag", _table_of_file()).where(F.col("_tag").isNotNull())
    data = st.latest_lines(picked).where(F.col("line_no") > 1)
    rows = data.select("_tag", st.split_fields("line", st.STAGE_SEP).alias("fields"))
    flagged = column_violations(line_flags(rows, F.col("_tag"), pivot=pivot))

    def n(c: str) -> Column:
        return F.sum(F.col(c).cast("bigint"))

    counts = flagged.groupBy("table_name", "column_name").agg(
        n("null_bad").alias("null_count"), n("type_bad").alias("type_count"), n("length_bad").alias("length_count"),
        n("count_bad").alias("field_count"))
    declared = spark.createDataFrame(
        [(t, c.name) for t in schemas.CORE for c in schemas.columns("core", t)] + [(t, "*") for t in schemas.CORE],
        "table_name string, column_name string")
    out = declared.join(counts, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                     for c in ("null_count", "type_count", "length_count", "field_count")])


def schema_violation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_violation_report(spark, st.read_stage_lines(spark, tables_dir))


def _violations_sql() -> str:
    parts = []
    for table, pattern in schemas.LOAD_PATTERNS.items():
        cols = schemas.columns("core", table)
        src = f"(SELECT {fields_sql('line', ';')} AS f FROM {picked_lines_sql(pattern_sql(pattern))})"
        for i, c in enumerate(cols):
            t = f"f[{i + 1}]"
            v = convert_sql(t, c)
            ok = f"len(f) = {len(cols)}"
            null_c = f"count(*) FILTER (WHERE {ok} AND {t} IS NULL)" if not c.nullable else "0"
            type_c = f"count(*) FILTER (WHERE {ok} AND {t} IS NOT NULL AND {v} IS NULL)" if c.type != "string" else "0"
            len_c = f"count(*) FILTER (WHERE {ok} AND length({v}) > {c.max_length})" if c.max_length else "0"
            parts.append(f"SELECT '{table}' AS table_name, '{c.name}' AS column_name, CAST({null_c} AS BIGINT) AS null_count,"
                         f" CAST({type_c} AS BIGINT) AS type_count, CAST({len_c} AS BIGINT) AS length_count,"
                         f" CAST(0 AS BIGINT) AS field_count FROM {src}")
        parts.append(f"SELECT '{table}', '*', 0, 0, 0, CAST(count(*) FILTER (WHERE len(f) <> {len(cols)}) AS BIGINT)"
                     f" FROM {src}")
    return " UNION ALL ".join(parts)


SCHEMA_VIOLATION_REPORT_SQL = _violations_sql()



# ---------------------------------------------------------------- deliveries
def stage_delivery_report(lines: DataFrame) -> DataFrame:
    """Per staged file name: how often it was delivered, its first and last
    arrival, the line count of the latest delivery (header included), and
    whether any earlier delivery differs from the latest one. Deliveries
    are compared exactly: each earlier delivery's lines are joined to the
    latest delivery's on line number and text."""
    staged = lines.where(st.in_area("stage"))
    per_delivery = staged.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("n"))
    latest = st.latest_lines(staged).select("file_name", "line_no", "line")
    latest_n = latest.groupBy("file_name").agg(F.count(F.lit(1)).alias("latest_n"))
    matched = (
        staged.join(latest.withColumnRenamed("line", "latest_line"), ["file_name", "line_no"])
        .where(F.col("line") == F.col("latest_line"))
        .groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("matched"))
    )
    deliveries = per_delivery.join(latest_n, "file_name").join(matched, ["file_name", "arrived_at"], "left")
    differs = (F.col("n") != F.col("latest_n")) | (F.coalesce(F.col("matched"), F.lit(0)) != F.col("latest_n"))
    return deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.max("latest_n").cast("bigint").alias("lines"),
        F.max(differs).alias("changed"),
    )


def stage_delivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_delivery_report(st.read_stage_lines(spark, tables_dir))


STAGE_DELIVERY_REPORT_SQL = """
WITH staged AS (SELECT * FROM h_stage_files WHERE regexp_matches(file_name, '(^|/)stage/')),
latest AS (SELECT s.file_name, s.line_no, s.line FROM staged s
           JOIN (SELECT file_name, max(arrived_at) AS arrived_at FROM staged GROUP BY file_name) d
             ON s.file_name = d.file_name AND s.arrived_at = d.arrived_at),
deliveries AS (SELECT DISTINCT file_name, arrived_at FROM staged),
differs AS (
  SELECT d.file_name, d.arrived_at,
         EXISTS (SELECT line_no, line FROM staged s WHERE s.file_name = d.file_name AND s.arrived_at = d.arrived_at
                 EXCEPT SELECT line_no, line FROM latest l WHERE l.file_name = d.file_name)
      OR EXISTS (SELECT line_no, line FROM latest l WHERE l.file_name = d.file_name
                 EXCEPT SELECT line_no, line FROM staged s WHERE s.file_name = d.file_name AND s.arrived_at = d.arrived_at)
         AS changed
  FROM deliveries d)
SELECT f.file_name, CAST(count(*) AS BIGINT) AS deliveries, min(f.arrived_at) AS first_arrived_at,
       max(f.arrived_at) AS last_arrived_at,
       CAST((SELECT count(*) FROM latest l WHERE l.file_name = f.file_name) AS BIGINT) AS lines,
       bool_or(f.changed) AS changed
FROM differs f GROUP BY f.file_name"""
