"""Quality reports on tiny tables made for the test, with the odd rows the
given tables rarely show: NULL references, conflicting keys and repeats."""

from __future__ import annotations

from starmart import schemas
from starmart.plans.reports import referential_integrity_report, repeated_rows


def core(spark, **rows):
    return {t: spark.createDataFrame(rows.get(t, []), schemas.struct("core", t)) for t in schemas.CORE}


def test_dangling_references_count_nulls_and_misses(spark):
    t = core(
        spark,
        region=[(0, "AFRICA", "c")],
        nation=[(0, "ALGERIA", 0, "c"), (1, "NOWHERE", 9, "c"), (2, "NULLAND", None, "c")],
        customer=[(1, "C1", "a", 0, "p", 1.0, "S", "c"), (2, "C2", "a", None, "p", 1.0, "S", "c"),
                  (3, "C3", "a", 7, "p", 1.0, "S", "c")],
    )
    rows = {r["check_name"]: (r["checked_rows"], r["rows"]) for r in referential_integrity_report(t).collect()}
    assert rows["nation_region"] == (3, 2)
    assert rows["customer_nation"] == (3, 2)
    assert rows["line_order"] == (0, 0)


def test_repeated_rows_and_conflicting_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (2, "B"), (3, None), (3, None), (None, "x")], "k bigint, v string")
    r = repeated_rows(df, "t", ("k",)).first()
    assert (r["rows"], r["distinct_rows"], r["distinct_keys"], r["conflicting_keys"]) == (7, 5, 4, 1)
