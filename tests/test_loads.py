"""Loads from the stage: binding, validation, all-or-none publishing, file
selection and deliveries. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import lines_df, stage_file
from pyspark.sql import functions as F

from starmart.plans.load import copy_into, load_table, reload_core
from starmart.sources.stage import select_stage_files
from starmart.sources.warehouse import Warehouse

NATION = ["0;ALGERIA;0;a comment", "1;ARGENTINA;1;", '2;BRAZIL;1;"x;""y"""']


def test_load_binds_by_position_and_converts(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines = lines_df(spark, stage_file("stage/b1/h_nation.csv", "nation", NATION))
    w = load_table(wh, lines, "nation")
    assert w.rows == 3
    rows = sorted(tuple(r) for r in wh.read("core", "nation").collect())
    assert rows == [(0, "ALGERIA", 0, "a comment"), (1, "ARGENTINA", 1, None), (2, "BRAZIL", 1, 'x;"y"')]


@pytest.mark.parametrize("bad", [
    "3;PERU",                      # a field too few
    "3;PERU;1;c;extra",            # a field too many
    ";PERU;1;c",                   # NULL in a NOT NULL column
    "3;" + "P" * 28 + ";1;c",      # 28 characters in a 27-character column
    "x;PERU;1;c",                  # not a number
])
def test_a_bad_line_fails_the_load_and_keeps_the_old_table(spark, scratch, bad):
    wh = Warehouse(spark, scratch)
    load_table(wh, lines_df(spark, stage_file("stage/b1/h_nation.csv", "nation", NATION)), "nation")
    broken = lines_df(spark, stage_file("stage/b2/h_nation.csv", "nation", ["5;KENYA;0;k", bad]))
    with pytest.raises(Exception):
        load_table(wh, broken, "nation")
    assert wh.read("core", "nation").count() == 3


def test_bad_date_fails_the_load(spark, scratch):
    wh = Warehouse(spark, scratch)
    row = "1;2;O;10.5;31.02.95;1-URGENT;Clerk#1;0;c"
    with pytest.raises(Exception):
        load_table(wh, lines_df(spark, stage_file("stage/b/h_order_1.csv", "orders", [row])), "orders")
    assert wh.read("core", "orders").count() == 0


def test_retail_price_rounds_and_dates_pivot(spark, scratch):
    wh = Warehouse(spark, scratch)
    part = ["1;n;m;b;t;5;c;900.5;x", "2;n;m;b;t;5;c;-12.5;x", "3;n;m;b;t;5;c;17.0;x"]
    load_table(wh, lines_df(spark, stage_file("stage/b/h_part.csv", "part", part)), "part")
    prices = dict(wh.read("core", "part").select("p_partkey", "p_retailprice").collect())
    assert prices == {1: 901, 2: -13, 3: 17}
    order = ["1;2;O;10.5;01.01.70;1-URGENT;Clerk#1;0;c", "2;2;O;10.5;31.12.69;1-URGENT;Clerk#1;0;c"]
    load_table(wh, lines_df(spark, stage_file("stage/b/h_order_1.csv", "orders", order)), "orders")
    dates = dict(wh.read("core", "orders").select("o_orderkey", "o_orderdate").collect())
    assert dates == {1: dt.date(1970, 1, 1), 2: dt.date(2069, 12, 31)}


def test_patterns_do_not_cross_match(spark):
    lines = lines_df(
        spark,
        stage_file("stage/b/h_part.csv", "part", ["1;n;m;b;t;5;c;9;x"]),
        stage_file("stage/b/h_partsupp.csv", "partsupp", ["1;1;5;1.5;c"]),
        stage_file("stage/b/h_lineitem_1.csv", "lineitem", []),
        stage_file("stage/b/h_lineitem_10.csv", "lineitem", []),
        stage_file("raw/b/h_part.csv", "part", []),
    )
    assert [r[0] for r in select_stage_files(lines, "h_part.csv").collect()] == ["stage/b/h_part.csv"]
    assert [r[0] for r in select_stage_files(lines, "h_lineitem_[0-9].csv").collect()] == ["stage/b/h_lineitem_1.csv"]
    assert select_stage_files(lines, "h_nation.csv").count() == 0


def test_latest_delivery_of_a_name_is_loaded_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    early = stage_file("stage/b/h_nation.csv", "nation", NATION[:1], dt.datetime(2026, 1, 5))
    late = stage_file("stage/b/h_nation.csv", "nation", NATION, dt.datetime(2026, 1, 6))
    assert load_table(wh, lines_df(spark, early, late), "nation").rows == 3


def test_copy_into_appends_all_or_nothing(spark, scratch):
    wh = Warehouse(spark, scratch)
    good = lines_df(spark, stage_file("stage/b/h_nation.csv", "nation", NATION))
    assert copy_into(wh, good, "nation").rows == 3
    assert copy_into(wh, good, "nation").rows == 3
    assert wh.read("core", "nation").count() == 6
    with pytest.raises(Exception):
        copy_into(wh, lines_df(spark, stage_file("stage/c/h_nation.csv", "nation", ["9;X;1;c", "bad"])), "nation")
    assert wh.read("core", "nation").count() == 6


def test_reload_core_publishes_all_tables_or_none(spark, scratch):
    wh = Warehouse(spark, scratch)
    ok = lines_df(spark, stage_file("stage/b/h_nation.csv", "nation", NATION),
                  stage_file("stage/b/h_region.csv", "region", ["0;AFRICA;c"]))
    counts = {w.table: w.rows for w in reload_core(wh, ok)}
    assert counts["nation"] == 3 and counts["region"] == 1 and counts["lineitem"] == 0
    broken = lines_df(spark, stage_file("stage/b/h_nation.csv", "nation", NATION),
                      stage_file("stage/b/h_region.csv", "region", ["0;AFRICA;c;extra"]))
    with pytest.raises(Exception):
        reload_core(wh, broken)
    assert wh.read("core", "region").where(F.col("r_name") == "AFRICA").count() == 1


def test_delivery_report_sees_a_changed_redelivery(spark):
    from starmart.plans.stage_queries import stage_delivery_report

    same_a = stage_file("stage/b/h_nation.csv", "nation", NATION, dt.datetime(2026, 1, 5))
    same_b = stage_file("stage/b/h_nation.csv", "nation", NATION, dt.datetime(2026, 1, 6))
    changed = stage_file("stage/b/h_region.csv", "region", ["0;AFRICA;c"], dt.datetime(2026, 1, 5))
    latest = stage_file("stage/b/h_region.csv", "region", ["0;AFRICA;changed"], dt.datetime(2026, 1, 7))
    report = {r["file_name"]: r for r in stage_delivery_report(lines_df(spark, same_a, same_b, changed, latest)).collect()}
    assert (report["stage/b/h_nation.csv"]["deliveries"], report["stage/b/h_nation.csv"]["changed"]) == (2, False)
    assert (report["stage/b/h_region.csv"]["deliveries"], report["stage/b/h_region.csv"]["changed"]) == (2, True)
    assert report["stage/b/h_region.csv"]["lines"] == 2
