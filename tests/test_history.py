"""Clones and table history: independence, as-of boundaries, empty
snapshots and retention, on small tables made for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starmart.plans.history import History, clone_table
from starmart.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 1, 10)
SCHEMA = "k bigint, v string"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_clone_is_independent_of_its_source(spark, scratch):
    wh = Warehouse(spark, scratch)
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], SCHEMA)
    wh.replace({("mart", "t"): src})
    clone = clone_table(wh, "mart", "t", "t_clone")
    assert sorted(tuple(r) for r in clone.collect()) == [(1, "a"), (1, "a"), (2, "b")]
    wh.replace({("mart", "t"): spark.createDataFrame([(3, "c")], SCHEMA)}, mode="append")
    assert wh.read("mart", "t").count() == 4
    assert wh.read("mart", "t_clone").count() == 3


def test_as_of_boundaries(spark, scratch):
    h = History(spark, scratch)
    first = spark.createDataFrame([(1, "first")], SCHEMA)
    second = spark.createDataFrame([(2, "second")], SCHEMA)
    h.snapshot(first, at(100))
    h.snapshot(second, at(200))

    def read(t):
        return [r["v"] for r in h.as_of(first.schema, now=at(t), offset_s=0, retention_days=1).collect()]

    with pytest.raises(ValueError):
        read(99)
    assert read(100) == ["first"]
    assert read(199) == ["first"]
    assert read(200) == ["second"]
    with pytest.raises(ValueError):
        h.as_of(first.schema, now=at(200) + dt.timedelta(days=5), offset_s=-4 * 86400, retention_days=3)


def test_empty_snapshot_reads_as_no_rows(spark, scratch):
    h = History(spark, scratch)
    rows = spark.createDataFrame([(1, "a")], SCHEMA)
    h.snapshot(rows, at(100))
    h.snapshot(rows.limit(0), at(200))
    assert h.as_of(rows.schema, now=at(250), offset_s=0).count() == 0
    assert h.rows(rows.schema).count() == 1


def test_retention_keeps_the_state_at_the_cutoff(spark, scratch):
    h = History(spark, scratch)
    rows = spark.createDataFrame([(1, "a")], SCHEMA)
    for days in (10, 5, 1):
        h.snapshot(rows, T0 - dt.timedelta(days=days))
    kept = sorted(r["snapshot_at"] for r in h.expire(now=T0, days=3).collect())
    assert kept == [T0 - dt.timedelta(days=5), T0 - dt.timedelta(days=1)]
    assert h.rows(rows.schema).count() == 2


def test_a_repeated_stamp_replaces_its_snapshot(spark, scratch):
    h = History(spark, scratch)
    h.snapshot(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), T0)
    h.snapshot(spark.createDataFrame([(1, "a")], SCHEMA), T0)
    schema = spark.createDataFrame([], SCHEMA).schema
    assert h.rows(schema).count() == 1
    assert h.as_of(schema, now=T0, offset_s=0).count() == 1
    assert [r["rows"] for r in h.kept().collect()] == [1]


def test_expiry_deletes_only_what_it_wrote_itself(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], SCHEMA)
    earlier = T0 - dt.timedelta(days=20)
    History(spark, scratch).snapshot(rows, earlier)
    h = History(spark, scratch)
    for days in (10, 5, 1):
        h.snapshot(rows, T0 - dt.timedelta(days=days))
    assert h.expire(now=T0, days=3).count() == 2 and h.rows(rows.schema).count() == 2
    files = [f for _, _, names in os.walk(scratch) for f in names if f.startswith("part-")]
    folders = [d for d, _, names in os.walk(os.path.join(scratch, "data")) if any(n.startswith("part-") for n in names)]
    assert len(folders) == 3 and not any(str((T0 - dt.timedelta(days=10) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)) in d for d in folders)
    assert len(files) > 3
    assert History(spark, scratch).kept().count() == 2
