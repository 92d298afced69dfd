"""SQL text of the core and mart views, for checking the DataFrame queries
against an independent SQL engine (DuckDB) over the same export tables.

The text is generated from the declared schemas, so both engines see the same
stripping, rounding and column order. Use ``with_views(body)`` to prefix a
query with the views it reads.
"""

from __future__ import annotations

from starmart import schemas
from starmart.functions.text import UNICODE_WHITESPACE

# The white-space set as a SQL expression of code points.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

# Exact money expressions, matching starmart.functions.money.
NET_SQL = "(CAST(l_extendedprice AS DECIMAL(15,2)) * (1 - CAST(l_discount AS DECIMAL(4,2))))"
CHARGE_SQL = f"({NET_SQL} * (1 + CAST(l_tax AS DECIMAL(4,2))))"


def _core_col(c: schemas.Column) -> str:
    if c.type == "string":
        return f"trim({c.name}, {WHITESPACE_SQL}) AS {c.name}"
    if c.name == "p_retailprice":
        return f"CAST(round(CAST({c.name} AS DOUBLE)) AS BIGINT) AS {c.name}"
    return f"CAST({c.name} AS {c.type.upper()}) AS {c.name}"


def _core_cte(table: str) -> str:
    cols = ", ".join(_core_col(c) for c in schemas.columns("core", table))
    return f"{table} AS (SELECT {cols} FROM {schemas.STEMS[table]})"


CORE_VIEW_CTES = ",\n".join(_core_cte(t) for t in schemas.CORE)


def _cols(table: str, alias_of: dict[str, str]) -> str:
    out = []
    for c in schemas.columns("mart", table):
        out.append(f"{alias_of[c.name[:c.name.index('_')]]}.{c.name}")
    return ", ".join(out)


MART_VIEW_CTES = ",\n".join([
    "nation_dim AS (SELECT " + _cols("nation_dim", {"n": "n", "r": "r"})
    + " FROM nation n LEFT JOIN region r ON r.r_regionkey = n.n_regionkey)",
    "customer_dim AS (SELECT " + _cols("customer_dim", {"c": "c"}) + " FROM customer c)",
    "partsupp_dim AS (SELECT " + _cols("partsupp_dim", {"ps": "ps", "p": "p", "s": "s"})
    + " FROM partsupp ps LEFT JOIN part p ON p.p_partkey = ps.ps_partkey"
    + " LEFT JOIN supplier s ON s.s_suppkey = ps.ps_suppkey)",
    "lineitem_order_fact AS (SELECT " + _cols("lineitem_order_fact", {"l": "l", "o": "o"})
    + " FROM lineitem l LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey)",
])


def with_core(body: str) -> str:
    return f"WITH {CORE_VIEW_CTES}\n{body}"


def with_mart(body: str) -> str:
    return f"WITH {CORE_VIEW_CTES},\n{MART_VIEW_CTES}\n{body}"
