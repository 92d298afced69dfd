"""Exact money arithmetic.

Sums of doubles depend on the order in which rows meet, so a result would
change with partitioning. Money is therefore cast to ``decimal(15,2)`` and
rates to ``decimal(4,2)``, summed exactly, and only the final sum is turned
back into a double. The inputs carry whole cents and rates in hundredths, so
the casts are exact and the answer does not depend on the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
RATE = "decimal(4,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def rate(c: Column | str) -> Column:
    return _col(c).cast(RATE)


def net_price(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """price * (1 - discount), exactly."""
    return money(price) * (F.lit(1) - rate(discount))


def charge(price: str = "l_extendedprice", discount: str = "l_discount", tax: str = "l_tax") -> Column:
    """price * (1 - discount) * (1 + tax), exactly."""
    return net_price(price, discount) * (F.lit(1) + rate(tax))


def total(expr: Column) -> Column:
    """Exact sum of a decimal expression, as a double; NULL on no rows."""
    return F.sum(expr).cast("double")


def mean(expr: Column) -> Column:
    """Mean as the exact sum divided by the count of non-NULL values."""
    return F.try_divide(F.sum(expr).cast("double"), F.count(expr).cast("double"))
