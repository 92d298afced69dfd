"""SQL text that parses the stage line table the way the Spark loads do, for
checking the loads against DuckDB over the same tables. Generated from the
declared schemas: field splitting with enclosure and doubled quotes, integers
rounded half away from zero, DD.MM.YY dates with the century pivot at 70."""

from __future__ import annotations

from starmart import schemas
from starmart.plans.view_sql import MART_VIEW_CTES

_UNQUOTE = (
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"')"
    " THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') WHEN f = '' THEN NULL ELSE f END"
)


def fields_sql(line: str, sep: str) -> str:
    rx = f'\\{sep}("(?:[^"]|"")*"|[^{sep}]*)'
    return f"list_transform(regexp_extract_all('{sep}' || {line}, '{rx}', 1), {_UNQUOTE})"


def pattern_sql(pattern: str) -> str:
    """Anchored regular expression of a load pattern ('[0-9]' is one digit)."""
    return "^" + "\\d".join(p.replace(".", "\\.") for p in pattern.split("[0-9]")) + "$"


def _base(col: str = "file_name") -> str:
    return f"regexp_extract({col}, '([^/]*)$', 1)"


def picked_lines_sql(name_regex: str, area: str = "stage") -> str:
    """Data lines (line_no > 1) of the latest delivery of each matching file."""
    where = f"regexp_matches(file_name, '(^|/){area}/') AND regexp_matches({_base()}, '{name_regex}')"
    return (
        f"(SELECT s.file_name, s.line_no, s.line FROM h_stage_files s JOIN "
        f"(SELECT file_name, max(arrived_at) AS arrived_at FROM h_stage_files WHERE {where} GROUP BY file_name) d "
        f"ON s.file_name = d.file_name AND s.arrived_at = d.arrived_at WHERE s.line_no > 1)"
    )


def convert_sql(text: str, c: schemas.Column) -> str:
    if c.type == "bigint":
        return (f"CASE WHEN regexp_matches({text}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') "
                f"THEN TRY_CAST((CASE WHEN {text} LIKE '-%' THEN -1 ELSE 1 END) * (TRY_CAST('0' || regexp_extract({text}, '^[+-]?(\\d*)', 1) AS HUGEINT)"
                f" + CASE WHEN regexp_matches({text}, '\\.[5-9]') THEN 1 ELSE 0 END) AS BIGINT) END")
    if c.type == "double":
        return (f"CASE WHEN regexp_matches({text}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
                f"THEN TRY_CAST({text} AS DOUBLE) END")
    if c.type == "date":
        return (f"CASE WHEN regexp_matches({text}, '^\\d{{2}}\\.\\d{{2}}\\.\\d{{2}}$') THEN CAST(try_strptime("
                f"substring({text}, 1, 6) || CASE WHEN CAST(substring({text}, 7, 2) AS INTEGER) >= 70 THEN '19' ELSE '20' END"
                f" || substring({text}, 7, 2), '%d.%m.%Y') AS DATE) END")
    return text


def staged_table_sql(table: str, pattern: str | None = None) -> str:
    """Typed rows of one core table from its staged files."""
    cols = schemas.columns("core", table)
    lines = picked_lines_sql(pattern_sql(pattern or schemas.LOAD_PATTERNS[table]))
    exprs = ", ".join(f"{convert_sql(f'fields[{i + 1}]', c)} AS {c.name}" for i, c in enumerate(cols))
    return f"SELECT {exprs} FROM (SELECT {fields_sql('line', ';')} AS fields FROM {lines})"


STAGED_CORE_CTES = ",\n".join(f"{t} AS ({staged_table_sql(t)})" for t in schemas.CORE)


def load_sql(table: str) -> str:
    return f"WITH {STAGED_CORE_CTES}\nSELECT * FROM {table}"


def table_counts_sql(tables: tuple[str, ...]) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in tables)


RELOAD_CORE_ROWS_SQL = f"WITH {STAGED_CORE_CTES}\n" + table_counts_sql(schemas.CORE_LOAD_ORDER)

REFRESH_ROWS_SQL = (
    f"WITH {STAGED_CORE_CTES},\n{MART_VIEW_CTES}\n"
    + " UNION ALL ".join(
        [f"SELECT 'core' AS layer, '{t}' AS table_name, count(*) AS rows FROM {t}" for t in schemas.CORE_LOAD_ORDER]
        + [f"SELECT 'mart' AS layer, '{t}' AS table_name, count(*) AS rows FROM {t}" for t in schemas.MART_BUILD_ORDER]
    )
)
