"""Star-schema builders: three dimensions and the order-line fact.

Every builder keeps the rows of its driving table as they are: outer joins
keep unmatched rows with NULL attributes, repeated rows stay repeated, and
repeated keys on the joined side multiply rows. No join carries a broadcast
hint: the joined sides grow with the data, so Spark picks broadcast only when
its measured size is under the threshold, and otherwise shuffles on the key
(with adaptive skew splitting for the hot supplier and popular parts).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart import schemas


def _ordered(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[c.name for c in schemas.columns("mart", table)])


def nation_dim(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Every nation with its region's name and comment; a nation without a
    region keeps NULLs. The region key is not kept."""
    r = region.select("r_regionkey", "r_name", "r_comment")
    joined = nation.join(r, nation["n_regionkey"] == r["r_regionkey"], "left")
    return _ordered(joined, "nation_dim")


def customer_dim(customer: DataFrame) -> DataFrame:
    """All eight customer columns, one row per customer row."""
    return _ordered(customer, "customer_dim")


def partsupp_dim(partsupp: DataFrame, part: DataFrame, supplier: DataFrame) -> DataFrame:
    """Every offer with its part's and its supplier's attributes."""
    joined = (
        partsupp.join(part, partsupp["ps_partkey"] == part["p_partkey"], "left")
        .join(supplier, partsupp["ps_suppkey"] == supplier["s_suppkey"], "left")
    )
    return _ordered(joined, "partsupp_dim")


def lineitem_order_fact(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line with its order's attributes. A line of an order listed twice
    appears twice; a line without an order stays once with NULL order columns;
    orders without lines do not appear."""
    joined = lineitem.join(orders, lineitem["l_orderkey"] == orders["o_orderkey"], "left")
    return _ordered(joined, "lineitem_order_fact")


def mart_view(core: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four mart tables as lazy views over core tables."""
    return {
        "nation_dim": nation_dim(core["nation"], core["region"]),
        "customer_dim": customer_dim(core["customer"]),
        "partsupp_dim": partsupp_dim(core["partsupp"], core["part"], core["supplier"]),
        "lineitem_order_fact": lineitem_order_fact(core["lineitem"], core["orders"]),
    }


BUILDERS = {
    "nation_dim": lambda core: nation_dim(core["nation"], core["region"]),
    "customer_dim": lambda core: customer_dim(core["customer"]),
    "partsupp_dim": lambda core: partsupp_dim(core["partsupp"], core["part"], core["supplier"]),
    "lineitem_order_fact": lambda core: lineitem_order_fact(core["lineitem"], core["orders"]),
}

# The core tables that each mart table is built from.
NEEDS = {
    "nation_dim": {"nation", "region"},
    "customer_dim": {"customer"},
    "partsupp_dim": {"partsupp", "part", "supplier"},
    "lineitem_order_fact": {"lineitem", "orders"},
}
