"""Declared schemas of the warehouse: the eight normalised core tables and the
four denormalised mart tables.

Every integer is 64-bit, money is double, dates are dates. ``CHAR(n)`` and
``VARCHAR(n)`` both become ``StringType`` with a maximum length in characters;
values are never padded. ``NOT NULL`` is carried as ``nullable=False`` and is
checked by the writers, because Spark does not enforce it on files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SPARK_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "string": T.StringType(),
}


@dataclass(frozen=True)
class Column:
    """One declared column: name, type, nullability and maximum text length."""

    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.type]


def _c(name: str, type_: str, nullable: bool = True, max_length: int | None = None) -> Column:
    return Column(name, type_, nullable, max_length)


def _s(name: str, max_length: int, nullable: bool = True) -> Column:
    return Column(name, "string", nullable, max_length)


# Core layer: the columns, order, types, NOT NULL flags and CHAR/VARCHAR
# lengths of the normalised TPC-H tables as the warehouse declares them.
CORE: dict[str, tuple[Column, ...]] = {
    "region": (
        _c("r_regionkey", "bigint"),
        _s("r_name", 25),
        _s("r_comment", 152),
    ),
    "nation": (
        _c("n_nationkey", "bigint", False),
        _s("n_name", 27),
        _c("n_regionkey", "bigint"),
        _s("n_comment", 155),
    ),
    "supplier": (
        _c("s_suppkey", "bigint", False),
        _s("s_name", 25),
        _s("s_address", 40),
        _c("s_nationkey", "bigint"),
        _s("s_phone", 15),
        _c("s_acctbal", "double"),
        _s("s_comment", 101),
    ),
    "customer": (
        _c("c_custkey", "bigint", False),
        _s("c_name", 25),
        _s("c_address", 40),
        _c("c_nationkey", "bigint"),
        _s("c_phone", 15),
        _c("c_acctbal", "double"),
        _s("c_mktsegment", 10),
        _s("c_comment", 117),
    ),
    "part": (
        _c("p_partkey", "bigint", False),
        _s("p_name", 55),
        _s("p_mfgr", 25),
        _s("p_brand", 10),
        _s("p_type", 25),
        _c("p_size", "bigint"),
        _s("p_container", 10),
        _c("p_retailprice", "bigint"),
        _s("p_comment", 23),
    ),
    "partsupp": (
        _c("ps_partkey", "bigint", False),
        _c("ps_suppkey", "bigint", False),
        _c("ps_availqty", "bigint"),
        _c("ps_supplycost", "double", False),
        _s("ps_comment", 199),
    ),
    "orders": (
        _c("o_orderkey", "bigint", False),
        _c("o_custkey", "bigint", False),
        _s("o_orderstatus", 1),
        _c("o_totalprice", "double"),
        _c("o_orderdate", "date"),
        _s("o_orderpriority", 15),
        _s("o_clerk", 15),
        _c("o_shippriority", "bigint"),
        _s("o_comment", 79),
    ),
    "lineitem": (
        _c("l_orderkey", "bigint", False),
        _c("l_partkey", "bigint", False),
        _c("l_suppkey", "bigint", False),
        _c("l_linenumber", "bigint", False),
        _c("l_quantity", "bigint", False),
        _c("l_extendedprice", "double", False),
        _c("l_discount", "double", False),
        _c("l_tax", "double", False),
        _s("l_returnflag", 1),
        _s("l_linestatus", 1),
        _c("l_shipdate", "date"),
        _c("l_commitdate", "date"),
        _c("l_receiptdate", "date"),
        _s("l_shipinstruct", 25),
        _s("l_shipmode", 10),
        _s("l_comment", 44),
    ),
}

_by_name = {c.name: c for cols in CORE.values() for c in cols}


def _from_core(*names: str, **not_null: bool) -> tuple[Column, ...]:
    out = []
    for n in names:
        base = _by_name[n]
        out.append(Column(n, base.type, not not_null.get(n, not base.nullable), base.max_length))
    return tuple(out)


# Mart layer: three dimensions and one fact, with the columns in declared order.
MART: dict[str, tuple[Column, ...]] = {
    "nation_dim": _from_core("n_nationkey", "n_name", "n_comment", "r_name", "r_comment"),
    "partsupp_dim": _from_core(
        "ps_partkey", "p_name", "p_mfgr", "p_brand", "p_type", "p_size", "p_container",
        "p_retailprice", "p_comment", "ps_suppkey", "s_name", "s_address", "s_nationkey",
        "s_phone", "s_acctbal", "s_comment", "ps_availqty", "ps_supplycost", "ps_comment",
    ),
    "customer_dim": _from_core(
        "c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
        "c_mktsegment", "c_comment",
    ),
    "lineitem_order_fact": _from_core(
        "l_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
        "o_orderpriority", "o_clerk", "o_shippriority", "o_comment", "l_partkey", "l_suppkey",
        "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag",
        "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct",
        "l_shipmode", "l_comment",
    ),
}

LAYERS = {"core": CORE, "mart": MART}

# Export file stem of each core table; orders is delivered under a singular stem.
STEMS: dict[str, str] = {
    "region": "h_region",
    "nation": "h_nation",
    "supplier": "h_supplier",
    "customer": "h_customer",
    "part": "h_part",
    "partsupp": "h_partsupp",
    "orders": "h_order",
    "lineitem": "h_lineitem",
}
TABLE_OF_STEM = {stem: table for table, stem in STEMS.items()}

# Load pattern of each core table on the last part of a staged file name.
# '[0-9]' is a single digit, so a tenth part file would not be picked up.
LOAD_PATTERNS: dict[str, str] = {
    "region": "h_region.csv",
    "nation": "h_nation.csv",
    "supplier": "h_supplier.csv",
    "customer": "h_customer.csv",
    "part": "h_part.csv",
    "partsupp": "h_partsupp.csv",
    "orders": "h_order_[0-9].csv",
    "lineitem": "h_lineitem_[0-9].csv",
}

# Number of staged files each export is split into; the rest go to one file.
STAGE_PARTS: dict[str, int] = {"h_lineitem": 8, "h_order": 2}

# Order in which the core tables are loaded by a full reload.
CORE_LOAD_ORDER = ("region", "nation", "customer", "part", "partsupp", "supplier", "lineitem", "orders")
MART_BUILD_ORDER = ("nation_dim", "customer_dim", "partsupp_dim", "lineitem_order_fact")


def columns(layer: str, table: str) -> tuple[Column, ...]:
    return LAYERS[layer][table]


def struct(layer: str, table: str) -> T.StructType:
    """Spark schema of a declared table, with lengths kept as field metadata."""
    fields = []
    for c in columns(layer, table):
        meta = {"max_length": c.max_length} if c.max_length else {}
        fields.append(T.StructField(c.name, c.spark_type, c.nullable, meta))
    return T.StructType(fields)


def parts_for(stem: str) -> int:
    return STAGE_PARTS.get(stem, 1)
