"""Refreshes from deliveries: the scheduled runs, and the answers from the mart
that a refresh writes. Lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import lines_df, stage_file

from starmart import schemas
from starmart.plans.answers import answers_after_refresh
from starmart.plans.load import reload_mart
from starmart.sources.warehouse import Warehouse
from starmart.streaming.schedule import refresh_on_schedule, refresh_once, run_times

DAY = dt.datetime(2026, 2, 10)
ORDER = "{0};7;O;10.5;01.05.97;1-URGENT;Clerk#1;0;c"
LINE = "{0};3;4;1;5;{1};0.05;0.02;N;O;01.06.97;02.06.97;03.06.97;NONE;AIR;c"


def at(hour: int, minute: int, second: int = 0) -> dt.datetime:
    return DAY.replace(hour=hour, minute=minute, second=second)


def file(stem: str, rows: list[str], when: dt.datetime, batch: str = "b1") -> list:
    table = schemas.TABLE_OF_STEM[stem.removesuffix("_1")]
    return stage_file(f"stage/{batch}/{stem}.csv", table, rows, when)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Lines before their order, a broken file and its mended copy, and a
    second delivery of a good one."""
    return lines_df(
        spark,
        file("h_order_1", [ORDER.format(1)], at(8, 0)),
        file("h_lineitem_1", [LINE.format(1, 100)], at(8, 10)),
        file("h_nation", ["1;PERU;0;c", "bad"], at(8, 30)),
        file("h_lineitem_1", [LINE.format(2, 50)] * 2, at(8, 30, 1), "b2"),
        file("h_nation", ["1;PERU;0;c"], at(8, 40)),
        file("h_order_1", [ORDER.format(2)], at(9, 20), "b2"),
        file("h_lineitem_1", [LINE.format(1, 999)] * 5, at(9, 30)))


def test_runs_belong_to_full_and_half_hours(deliveries):
    assert run_times(deliveries) == [at(8, 0), at(8, 30), at(9, 0), at(9, 30)]


def test_scheduled_runs_add_files_once_and_keep_the_mart(spark, scratch, deliveries):
    wh = Warehouse(spark, scratch)
    got = {(r["run_at"].strftime("%H%M"), r["layer"], r["table_name"]): r["rows"] for r in refresh_on_schedule(wh, deliveries).collect()}
    assert len(got) == 4 * 12

    def over_runs(layer, table):
        return [got[t, layer, table] for t in ("0800", "0830", "0900", "0930")]

    assert over_runs("core", "orders") == [1, 1, 1, 2]
    assert over_runs("core", "lineitem") == [0, 1, 3, 3]
    assert over_runs("core", "nation") == [0, 0, 0, 0]
    assert over_runs("mart", "lineitem_order_fact") == [0, 1, 1, 3]  # the order of the second batch is late
    before = wh.current_rows()
    assert refresh_once(wh, deliveries.where("false"), run=5) and wh.current_rows() == before
    assert refresh_once(wh, deliveries, run=6) and wh.current_rows() == before


def test_a_failed_core_load_leaves_both_layers(spark, scratch, deliveries):
    wh = Warehouse(spark, scratch)
    answers_after_refresh(wh, deliveries)
    before = {k: wh.current_paths(*k) for k in wh.current_rows()}
    broken = lines_df(spark, file("h_region", ["x;ASIA;c"], at(9, 0)))
    with pytest.raises(Exception, match="bad_value"):
        answers_after_refresh(wh, deliveries.union(broken))
    assert {k: wh.current_paths(*k) for k in wh.current_rows()} == before
    reload_mart(wh)
    assert wh.read("mart", "lineitem_order_fact").count() == 7
