"""Standing loads: each delivered file loads exactly once, a bad file loads
nothing without stopping the others, and restarts take only new files.
Lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from helpers import lines_df, stage_file

from starmart.sources.warehouse import Warehouse
from starmart.streaming.pipes import drain, handled_files, land, reload_core_via_pipes, stage_paths

NATION = ["0;ALGERIA;0;a", "1;ARGENTINA;1;b"]


def test_drain_add_and_drain_twice(spark, scratch):
    wh = Warehouse(spark, scratch)
    landing, checkpoint = stage_paths(scratch)
    first = stage_file("stage/b1/h_nation.csv", "nation", NATION, dt.datetime(2026, 1, 5))
    land(lines_df(spark, first), landing)
    drain(spark, wh, landing, checkpoint, run=1, tables=["nation"])
    assert wh.read("core", "nation").count() == 2
    again = stage_file("stage/b1/h_nation.csv", "nation", NATION + ["2;BRAZIL;1;c"], dt.datetime(2026, 1, 6))
    bad = stage_file("stage/b2/h_nation.csv", "nation", ["3;PERU;1;c", "oops"], dt.datetime(2026, 1, 6))
    new = stage_file("stage/b3/h_nation.csv", "nation", ["4;CHILE;1;c"], dt.datetime(2026, 1, 7))
    land(lines_df(spark, again, bad, new), landing)
    drain(spark, wh, landing, checkpoint, run=2, tables=["nation"])
    drain(spark, wh, landing, checkpoint, run=3, tables=["nation"])
    keys = sorted(r["n_nationkey"] for r in wh.read("core", "nation").collect())
    assert keys == [0, 1, 4]
    handled = {r["file_name"]: (r["rows"], r["run"]) for r in handled_files(wh, ["nation"]).collect()}
    assert handled == {"stage/b1/h_nation.csv": (2, 1), "stage/b2/h_nation.csv": (0, 2),
                       "stage/b3/h_nation.csv": (1, 2)}


def test_one_delivery_in_two_steps_and_landed_again(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines = stage_file("stage/b1/h_nation.csv", "nation", NATION + ["2;BRAZIL;1;c"], dt.datetime(2026, 1, 5))
    landing, checkpoint = stage_paths(scratch)
    for step in (lines[:2], lines[2:], lines):
        land(lines_df(spark, step), landing)
        drain(spark, wh, landing, checkpoint, tables=["nation"])
    assert sorted(r["n_nationkey"] for r in wh.read("core", "nation").collect()) == [0, 1, 2]
    assert [r["rows"] for r in handled_files(wh, ["nation"]).collect()] == [3]


def test_reload_twice_gives_the_same_core(spark, scratch):
    wh = Warehouse(spark, scratch)
    lines = lines_df(spark, stage_file("stage/b1/h_nation.csv", "nation", NATION))
    first, second = (sorted(map(tuple, reload_core_via_pipes(spark, wh, lines).collect())) for _ in range(2))
    assert first == second and ("nation", 2) in first
