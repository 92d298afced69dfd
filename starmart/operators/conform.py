"""Binding text fields to a declared table: conversion and validation.

Fields bind by position to the declared columns. Each line gets the first
rule it breaks, in this order:

* ``field_count``   the number of fields differs from the column count;
* ``bad_value``     a non-NULL field does not convert to its column type;
* ``null_required`` a NOT NULL column is NULL;
* ``too_long``      text is longer than its declared length (in characters).

A checked write turns any rule break into a task failure (``raise_error``
inside the written projection), so the one pass that writes also validates,
and a failed job commits no file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import decimal_comma, strip_ws, to_typed


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _typed(rows: DataFrame, table: str, fields: str, keep: tuple[str, ...], pivot: int,
           extra: tuple[Column, ...] = ()) -> DataFrame:
    """First of two projections: the field texts and their typed values, as
    columns. Rules are checked in a second projection over these columns,
    which keeps each generated method small enough to be compiled and lets
    every conversion run once per field."""
    cols = schemas.columns("core", table)
    arr = F.col(fields)
    return rows.select(
        *[F.col(k) for k in keep], *extra, F.size(arr).alias("_n"),
        *[F.get(arr, F.lit(i)).alias(f"_t{i}") for i in range(len(cols))],
        *[to_typed(F.get(arr, F.lit(i)), c.type, pivot).alias(c.name) for i, c in enumerate(cols)],
    )


def bind(rows: DataFrame, table: str, fields: str = "fields", keep: tuple[str, ...] = (), pivot: int = 70,
         expected_fields: Column | None = None) -> DataFrame:
    """Typed columns of ``table`` from a fields array, plus ``_reason``: the
    first rule the line breaks, or NULL for a valid line. ``expected_fields``
    is a field count to expect besides the column count (a raw file's header)."""
    cols = schemas.columns("core", table)
    extra = (expected_fields.alias("_expected"),) if expected_fields is not None else ()
    typed = _typed(rows, table, fields, keep, pivot, extra)
    count_bad = F.col("_n") != len(cols)
    if expected_fields is not None:
        count_bad = count_bad | (F.col("_n") != F.col("_expected"))
    value_bad = _any([F.col(f"_t{i}").isNotNull() & F.col(c.name).isNull()
                      for i, c in enumerate(cols) if c.type != "string"])
    null_bad = _any([F.col(c.name).isNull() for c in cols if not c.nullable])
    long_bad = _any([F.length(c.name) > c.max_length for c in cols if c.max_length])
    reason = (
        F.when(count_bad, F.lit("field_count"))
        .when(value_bad, F.lit("bad_value"))
        .when(null_bad, F.lit("null_required"))
        .when(long_bad, F.lit("too_long"))
    )
    return typed.select(*[F.col(k) for k in keep], *[F.col(c.name) for c in cols], reason.alias("_reason"))


def checked(df: DataFrame, layer: str, table: str, reason: Column | None = None, what: Column | None = None) -> DataFrame:
    """The declared columns of a table, failing the running job on the first
    row that breaks a rule. ``reason`` is an extra per-row rule (such as a
    conversion failure); NOT NULL and lengths are always checked."""
    cols = schemas.columns(layer, table)
    null_bad = [F.col(c.name).isNull() for c in cols if not c.nullable]
    long_bad = [F.length(F.col(c.name)) > c.max_length for c in cols if c.max_length]
    rule = F.when(_any(null_bad), F.lit("null_required")).when(_any(long_bad), F.lit("too_long"))
    if reason is not None:
        rule = F.coalesce(reason, rule)
    where = what if what is not None else F.lit("")
    msg = F.concat(F.lit(f"{layer}.{table}: "), rule, F.lit(" "), where)
    first = cols[0].name
    guarded = F.when(rule.isNotNull(), F.raise_error(msg)).otherwise(F.col(first)).alias(first)
    return df.select(guarded, *[F.col(c.name) for c in cols[1:]])


# ---------------------------------------------------------------- rules for lines of any table
MAX_FIELDS = max(len(cols) for cols in schemas.CORE.values())


def _by_table(values: dict[str, list]) -> Column:
    """A literal map from core table name to an array of per-position values."""
    pairs = []
    for table, vals in values.items():
        pairs += [F.lit(table), F.array(*[F.lit(v) for v in vals])]
    return F.create_map(*pairs)


def _declared(table: Column, what: str) -> Column:
    """Per-position declared ``type``, ``required``, ``max_length`` or
    ``name`` of the core table named by ``table``."""
    values = {
        "type": lambda c: c.type,
        "required": lambda c: not c.nullable,
        "max_length": lambda c: c.max_length or 0,
        "name": lambda c: c.name,
    }[what]
    return F.try_element_at(_by_table({t: [values(c) for c in cols] for t, cols in schemas.CORE.items()}), table)


def _at(arr: Column, i: int) -> Column:
    return F.try_element_at(arr, F.lit(i + 1))


def line_flags(rows: DataFrame, table: Column, fields: str = "fields", keep: tuple[str, ...] = (),
               pivot: int = 70, clean: bool = False, expected_fields: Column | None = None) -> DataFrame:
    """Per line of any core table (named per row by ``table``): the field
    count and, per declared position, whether a required value is NULL, a
    value does not convert, or text is too long. The declared schema is
    looked up from small literal maps, so lines of all tables are checked in
    one pass. ``clean`` first strips each field and turns decimal commas
    into points in numeric positions (raw exports).

    Two projections: the texts and their declared type, requiredness and
    length first, then the flags over those columns, so each text is
    computed once and every generated method stays small."""
    arr = F.col(fields)
    types, required, lengths = _declared(table, "type"), _declared(table, "required"), _declared(table, "max_length")
    first = [F.col(k) for k in keep] + [table.alias("_table"), F.size(arr).alias("_n"), F.size(types).alias("_ncols")]
    if expected_fields is not None:
        first.append(expected_fields.alias("_expected"))
    if clean:
        rows = rows.withColumn("_types", declared_types(table)).withColumn(
            fields, clean_any_fields(arr, F.col("_types"))).drop("_types")
    for i in range(MAX_FIELDS):
        t, ty = _at(arr, i), _at(types, i)
        first += [t.alias(f"_t{i}"), ty.alias(f"_ty{i}"),
                  F.coalesce(_at(required, i), F.lit(False)).alias(f"_rq{i}"), _at(lengths, i).alias(f"_ml{i}")]
    texts = rows.select(*first)
    second = [F.col(k) for k in keep] + [F.col("_table"), F.col("_n"), F.col("_ncols")]
    if expected_fields is not None:
        second.append(F.col("_expected"))
    for i in range(MAX_FIELDS):
        t, ty = F.col(f"_t{i}"), F.col(f"_ty{i}")
        bad = (
            F.when(ty == "bigint", to_typed(t, "bigint", pivot).isNull())
            .when(ty == "double", to_typed(t, "double", pivot).isNull())
            .when(ty == "date", to_typed(t, "date", pivot).isNull())
            .otherwise(F.lit(False))
        )
        second += [
            (t.isNull() & F.col(f"_rq{i}")).alias(f"_null{i}"),
            (t.isNotNull() & bad).alias(f"_type{i}"),
            ((ty == "string") & (F.length(t) > F.col(f"_ml{i}"))).alias(f"_long{i}"),
        ]
    return texts.select(*second)


def declared_types(table: Column) -> Column:
    """Array of the declared column types of the core table named by ``table``."""
    return _declared(table, "type")


def clean_any_fields(fields: Column, types: Column) -> Column:
    """Raw export cleaning for lines of any table: every field stripped, and
    decimal commas turned into points where ``types`` (the row's declared
    column types, ``declared_types``) says the position is numeric."""

    def one(x: Column, i: Column) -> Column:
        s = strip_ws(x)
        return F.when(F.try_element_at(types, i + 1).isin("bigint", "double"), decimal_comma(s)).otherwise(s)

    return F.transform(fields, one)


def first_rule(flags: DataFrame) -> Column:
    """The first rule a line breaks, from ``line_flags`` columns."""
    count_bad = F.col("_n") != F.col("_ncols")
    if "_expected" in flags.columns:
        count_bad = count_bad | (F.col("_n") != F.col("_expected"))

    def any_of(prefix: str) -> Column:
        return _any([F.coalesce(F.col(f"{prefix}{i}"), F.lit(False)) for i in range(MAX_FIELDS)])

    return (
        F.when(count_bad, F.lit("field_count"))
        .when(any_of("_type"), F.lit("bad_value"))
        .when(any_of("_null"), F.lit("null_required"))
        .when(any_of("_long"), F.lit("too_long"))
    )


def column_violations(flags: DataFrame) -> DataFrame:
    """One row per (line, declared column) of lines with the right field
    count, and one per line under column '*': (table_name, column_name,
    count_bad, null_bad, type_bad, length_bad)."""
    ok = F.col("_n") == F.col("_ncols")
    names = _declared(F.col("_table"), "name")
    cells = []
    for i in range(MAX_FIELDS):
        cells.append(F.struct(
            _at(names, i).alias("column_name"),
            F.lit(False).alias("count_bad"),
            F.coalesce(ok & F.col(f"_null{i}"), F.lit(False)).alias("null_bad"),
            F.coalesce(ok & F.col(f"_type{i}"), F.lit(False)).alias("type_bad"),
            F.coalesce(ok & F.col(f"_long{i}"), F.lit(False)).alias("length_bad"),
        ))
    cells.append(F.struct(F.lit("*").alias("column_name"), (~ok).alias("count_bad"), F.lit(False).alias("null_bad"),
                          F.lit(False).alias("type_bad"), F.lit(False).alias("length_bad")))
    exploded = flags.select(F.col("_table").alias("table_name"), F.inline(F.array(*cells)))
    return exploded.where(F.col("column_name").isNotNull())
