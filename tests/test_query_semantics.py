"""Where the star-schema answers differ from the normalised ones, and the
builders' outer-join and repeat rules, on tiny tables made for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import schemas
from starmart.operators.conform import checked
from starmart.operators.mart import lineitem_order_fact, nation_dim, partsupp_dim
from starmart.sources.warehouse import Warehouse

D = dt.date


def core(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), schemas.struct("core", t)) for t in schemas.CORE}


def line(ok, pk, sk, ln, qty=1, price=100.0, disc=0.0, tax=0.0, flag="N", ship=D(1996, 1, 1),
         commit=D(1996, 1, 1), receipt=D(1996, 1, 1)):
    return (ok, pk, sk, ln, qty, price, disc, tax, flag, "O", ship, commit, receipt, "NONE", "AIR", "c")


def order(ok, ck, day=D(1997, 2, 1), prio="1-URGENT"):
    return (ok, ck, "O", 1.0, day, prio, "Clerk#1", 0, "c")


REGIONS = [(0, "AFRICA", "c"), (3, "EUROPE", "c")]
NATIONS = [(0, "ALGERIA", 0, "c"), (6, "FRANCE", 3, "c"), (7, "GERMANY", 3, "c")]


@pytest.fixture()
def one_line_three_offers(spark):
    cust = [(1, "C1", "a", 6, "ph", 1.0, "AUTOMOBILE", "c"), (2, "C2", "a", 7, "ph", 1.0, "AUTOMOBILE", "c")]
    supp = [(1, "S1", "a", 6, "ph", 1.0, "c"), (2, "S2", "a", 7, "ph", 1.0, "c")]
    offers = [(1, 1, 1, 1.0, "c"), (2, 1, 1, 1.0, "c"), (3, 1, 1, 1.0, "c"), (4, 2, 1, 1.0, "c")]
    lines = [line(1, 1, 1, 1, price=100.0, ship=D(1995, 6, 1)), line(2, 4, 2, 1, price=10.0, ship=D(1995, 6, 1))]
    return core(spark, customer=cust, supplier=supp, partsupp=offers, nation=NATIONS, region=REGIONS,
                orders=[order(1, 1), order(2, 1)], lineitem=lines)


def test_outer_joins_keep_unmatched_rows(spark):
    t = core(spark, nation=[(9, "NOWHERE", 99, "c")], partsupp=[(5, 6, 1, 1.0, "c")])
    nd = nation_dim(t["nation"], t["region"]).collect()
    assert [(r["n_nationkey"], r["r_name"]) for r in nd] == [(9, None)]
    ps = partsupp_dim(t["partsupp"], t["part"], t["supplier"]).collect()
    assert [(r["ps_partkey"], r["p_name"], r["s_name"]) for r in ps] == [(5, None, None)]


def test_repeated_order_doubles_its_lines_and_orphans_stay(spark, scratch):
    t = core(spark, lineitem=[line(1, 1, 1, 1), line(2, 1, 1, 1)], orders=[order(1, 1), order(1, 1)])
    fact = lineitem_order_fact(t["lineitem"], t["orders"])
    assert fact.count() == 3
    assert fact.where("l_orderkey = 2 AND o_custkey IS NULL").count() == 1
    with pytest.raises(Exception):
        Warehouse(spark, scratch).replace({("mart", "lineitem_order_fact"): checked(fact, "mart", "lineitem_order_fact")})
