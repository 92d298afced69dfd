"""Repairing core, and the fact stored by date."""

from __future__ import annotations

import pytest

from starmart import schemas
from starmart.plans.repair import REPAIR_ORDER, repair_core
from starmart.sources.tables import read_core_view
from starmart.sources.warehouse import Warehouse


def test_a_broken_customer_takes_orders_and_lines_along(spark, scratch):
    """Made-up rows: nation 9 is unknown, so customer 2, its order and that
    order's line go; NULL references and rows that differ stay."""
    rows = {
        "region": [(0, "ASIA", None), (0, "ASIA", None)],
        "nation": [(1, "PERU", 0, "c"), (2, "CHILE", None, "c")],
        "customer": [(1, "A", "a", 1, "p", 1.0, "S", "c"), (2, "B", "a", 9, "p", 1.0, "S", "c"), (3, "C", "a", None, "p", 1.0, "S", "c")],
        "part": [(1, "n", "m", "b", "t", 1, "c", 1, "c")],
        "supplier": [(1, "S", "a", 2, "p", 1.0, "c")],
        "partsupp": [(1, 1, 5, 1.0, "x"), (1, 1, 5, 1.0, "x"), (1, 1, 5, 1.0, "X")],
        "orders": [(k, k, "O", 1.0, None, "p", "c", 0, "c") for k in (1, 2, 3)],
        "lineitem": [(k, 1, s, 1, 1, 1.0, 0.0, 0.0, "N", "O", None, None, None, None, None, None) for k, s in ((1, 1), (2, 1), (3, 8), (3, 1))],
    }
    core = {t: spark.createDataFrame(rows[t], schemas.struct("core", t)) for t in schemas.CORE}
    wh = Warehouse(spark, scratch)
    got = {r[0]: tuple(r)[1:] for r in repair_core(wh, core).collect()}
    assert got == {"region": (2, 1, 0, 1), "nation": (2, 0, 0, 2), "supplier": (1, 0, 0, 1), "customer": (3, 0, 1, 2),
                   "part": (1, 0, 0, 1), "partsupp": (3, 1, 0, 2), "orders": (3, 0, 1, 2), "lineitem": (4, 0, 2, 2)}
    aside = {t: [r["broken_reference"] for r in wh.read("set_aside", t).collect()] for t in REPAIR_ORDER}
    assert aside["customer"] == ["customer_nation"] and aside["orders"] == ["order_customer"]
    assert sorted(aside["lineitem"]) == ["line_offer", "line_order"]
    again = repair_core(Warehouse(spark, f"{scratch}/again"), {t: wh.read("core", t) for t in schemas.CORE}).collect()
    assert all(r["repeats"] == r["set_aside"] == 0 and r["rows_out"] == got[r["table_name"]][3] for r in again)


def test_repair_writes_each_row_once(spark, scratch, sf0001, monkeypatch):
    written, write = [], Warehouse.write
    monkeypatch.setattr(Warehouse, "write", lambda *args, **more: written.append(write(*args, **more)) or written[-1])
    report = {r["table_name"]: r for r in repair_core(Warehouse(spark, scratch), read_core_view(spark, sf0001)).collect()}
    assert sum(w.rows for w in written if w.table == "lineitem") == report["lineitem"]["rows_out"] + report["lineitem"]["set_aside"]
