"""Column expressions for delimited text: stripping, tokenising, quoting and
number and date conversion. All are built-in Spark expressions, so they run
inside the JVM and stay in whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, the en quad to hair space range U+2000-U+200A, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; NULL stays NULL."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(UNICODE_WHITESPACE))


def field_pattern(sep: str) -> str:
    """Regular expression matching one delimited field together with the
    delimiter in front of it (a line is tokenised with the delimiter
    prepended). A field is either enclosed in double quotes, with inner quotes
    doubled, and followed by a delimiter or the end, or any run of
    non-delimiter characters. The quantifiers give nothing back, so a field of
    any length needs no stack."""
    s = re.escape(sep)
    return s + '("[^"]*+(?:""[^"]*+)*+"(?=' + s + r"|\z)|[^" + s + "]*)"


def unquote_field(f: Column) -> Column:
    """Remove a field's enclosure and undouble inner quotes; an empty
    unenclosed field is NULL and an enclosed empty field is ''."""
    enclosed = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return (
        F.when(enclosed, F.replace(inner, F.lit('""'), F.lit('"')))
        .when(f == "", F.lit(None).cast("string"))
        .otherwise(f)
    )


def split_fields(line: Column | str, sep: str) -> Column:
    """Split a delimited line into its fields, honouring double-quote
    enclosure, as an array of strings. A line without any quote (most staged
    lines) is split on the delimiter directly, which is several times
    cheaper than the quote-aware regular expression and gives the same
    fields."""
    line = F.col(line) if isinstance(line, str) else line
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field_pattern(sep)), 1), unquote_field)
    plain = F.transform(F.split(line, re.escape(sep), -1), lambda x: F.when(x != "", x))
    return F.when(line.contains('"'), quoted).otherwise(plain)


def decimal_comma(c: Column) -> Column:
    """Turn every decimal comma into a point; no other character changes."""
    return F.translate(c, ",", ".")


def parse_short_date(c: Column, pivot: int = 70) -> Column:
    """Parse DD.MM.YY as a date, YY >= pivot meaning 19YY and otherwise 20YY.
    Any other text, or an impossible date, gives NULL."""
    yy = F.substring(c, 7, 2)
    century = F.when(yy.try_cast("int") >= F.lit(pivot), F.lit("19")).otherwise(F.lit("20"))
    text = F.concat(F.substring(c, 1, 6), century, yy)
    return F.when(c.rlike(r"^\d\d\.\d\d\.\d\d\z"), F.try_to_date(text, "dd.MM.yyyy"))


def format_short_date(c: Column) -> Column:
    """Format a date as DD.MM.YY."""
    return F.date_format(c, "dd.MM.yy")


def to_integer(text: Column) -> Column:
    """Integer from decimal text, a fraction rounded half away from zero;
    text that is not a number gives NULL. The first fractional digit alone
    decides, so no digit is rounded twice."""
    whole = F.regexp_extract(text, r"^[+-]?(\d*)", 1)
    up = (F.regexp_extract(text, r"\.(\d)", 1) >= "5").cast("int")
    size = F.when(whole == "", F.lit(0)).otherwise(whole.try_cast("decimal(38,0)")) + up
    number = F.when(text.try_cast("double").isNotNull(), F.when(text.startswith("-"), -size).otherwise(size))
    return number.try_cast("bigint")


def to_double(text: Column) -> Column:
    """Double from decimal text; text that is not a number gives NULL."""
    ok = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")
    return F.when(ok, text.try_cast("double"))


def to_typed(text: Column, type_: str, pivot: int = 70) -> Column:
    """Convert field text to a declared type, NULL where it does not convert."""
    if type_ == "bigint":
        ok = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z")
        return F.when(ok, to_integer(text))
    if type_ == "double":
        return to_double(text)
    if type_ == "date":
        return parse_short_date(text, pivot)
    return text


def quote_field(c: Column, sep: str) -> Column:
    """Staged CSV form of a text field: enclosed in double quotes, with inner
    quotes doubled, exactly when it holds the delimiter, a quote or a line
    break, or is empty; NULL is an empty unenclosed field."""
    needs = c.contains(sep) | c.contains('"') | c.contains("\n") | c.contains("\r") | (c == "")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)
