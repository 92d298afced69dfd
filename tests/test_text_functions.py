"""Column expressions for delimited text, on small rows made for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.text import parse_short_date, quote_field, split_fields, strip_ws, to_typed


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("x")).first()["x"]


def test_short_dates_use_century_pivot(spark):
    cases = {"01.01.70": dt.date(1970, 1, 1), "31.12.99": dt.date(1999, 12, 31), "29.02.00": dt.date(2000, 2, 29),
             "31.12.69": dt.date(2069, 12, 31), "31.02.95": None, "1.1.70": None, "01.01.1970": None, None: None}
    for text, want in cases.items():
        assert _one(spark, parse_short_date, text) == want, text


def test_integers_round_half_away_from_zero(spark):
    cases = {"900.5": 901, "17.0": 17, "-12.5": -13, "6890.84": 6891, "12": 12, "abc": None, "1e5": None, "": None}
    for text, want in cases.items():
        assert _one(spark, lambda c: to_typed(c, "bigint"), text) == want, text


def test_doubles_and_decimal_commas(spark):
    assert _one(spark, lambda c: to_typed(F.translate(c, ",", "."), "double"), "-12,5") == -12.5
    assert _one(spark, lambda c: to_typed(c, "double"), "x1") is None


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    assert _one(spark, strip_ws, "\t  a  b　 ") == "a  b"
    assert _one(spark, strip_ws, " \t ") == ""
    assert _one(spark, strip_ws, None) is None


def test_split_honours_enclosure_and_doubled_quotes(spark):
    # Made-up staged line with a quoted delimiter, a doubled quote, an empty
    # enclosed field and an empty unenclosed field.
    line = '7;"a;""b""";"";;x,y'
    got = _one(spark, lambda c: split_fields(c, ";"), line)
    assert got == ["7", 'a;"b"', "", None, "x,y"]
    raw = _one(spark, lambda c: split_fields(c, "|"), '1|" pad |x "|12,5')
    assert raw == ["1", " pad |x ", "12,5"]


def test_quoting_round_trips_through_the_splitter(spark):
    fields = ["plain", "has;semi", 'has"quote', "", None, "comma, kept"]
    df = spark.createDataFrame([(fields,)], "f array<string>")
    line = df.select(F.array_join(F.transform("f", lambda x: quote_field(x, ";")), ";").alias("l"))
    back = line.select(split_fields("l", ";").alias("f")).first()["f"]
    assert back == fields


def test_quoting_round_trip_holds_for_many_generated_rows(spark):
    """Law: formatting fields as a staged line and splitting it again gives
    the fields back, for fields mixing delimiters, quotes, padding and
    non-ASCII text (generated for the test)."""
    import random

    rng = random.Random(7)
    alphabet = ["a", "Z", " ", "\t", ";", '"', "|", ",", "é", "Ж", "日", "0", "."]
    rows = []
    for _ in range(400):
        n = rng.randint(1, 6)
        rows.append(([None if rng.random() < 0.1 else "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
                      for _ in range(n)],))
    df = spark.createDataFrame(rows, "f array<string>")
    line = F.array_join(F.transform("f", lambda x: quote_field(x, ";")), ";")
    back = df.select("f", split_fields(line, ";").alias("g"))
    assert back.where(~F.col("f").eqNullSafe(F.col("g"))).count() == 0


def test_strip_is_idempotent_and_commutes_with_decimal_commas(spark):
    df = spark.createDataFrame([(" 1,5\t",), ("a , b",), (" ",), (None,), (" x　",)], "v string")
    once = strip_ws(F.col("v"))
    assert df.where(~strip_ws(once).eqNullSafe(once)).count() == 0
    a = F.translate(strip_ws(F.col("v")), ",", ".")
    b = strip_ws(F.translate(F.col("v"), ",", "."))
    assert df.where(~a.eqNullSafe(b)).count() == 0


def test_numbers_round_once_and_ends_are_strict(spark):
    texts = ["900.4999999", "900.5", "-900.5", "-0.4", ".5", "12\n", "7"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(to_typed(F.col("t"), "bigint")).collect()]
    assert got == [900, 901, -901, 0, 1, None, 7]
    dates = spark.createDataFrame([("01.01.95\n",), ("01.01.95",)], "t string").select(parse_short_date(F.col("t")))
    assert [r[0] is None for r in dates.collect()] == [True, False]


def test_a_field_of_many_doubled_quotes(spark):
    line = '"' + '""' * 20_000 + '";x'
    fields = spark.createDataFrame([(line,)], "t string").select(split_fields("t", ";")).first()[0]
    assert fields == ['"' * 20_000, "x"]
