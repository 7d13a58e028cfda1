"""Exact money and rate expressions.

Money is ``decimal(18,2)`` and rates ``decimal(18,8)``; nothing passes through
floating point. Casts between decimals round half away from zero, which is the
half-up rounding the books use.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(18,8)"
RATIO6 = "decimal(18,6)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Round half-up to cents as ``decimal(18,2)``."""
    return col_(c).cast(MONEY)


def minor_to_amount(c: Column | str) -> Column:
    """Integer minor units to an exact amount with two places, for every currency.

    Multiplied by 0.01, which is as exact as a division by 100 and spares its long quotient.
    """
    return (col_(c).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def dec(value: Decimal | str | int, type_: str = MONEY) -> Column:
    """A decimal literal of a fixed type."""
    return F.lit(str(value)).cast(type_)


def invert_rate(c: Column | str) -> Column:
    """``1 / rate`` half-up to 8 places; NULL for a NULL or zero rate."""
    c = col_(c)
    return F.when(c != 0, (F.lit(1).cast("decimal(1,0)") / c).cast(RATE))


def value_in_eur(amount: Column, rate: Column) -> Column:
    """Amount times rate, half-up to cents (NULL if either is NULL)."""
    return money(amount * rate)


def ratio8(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` half-up to 8 places; NULL if either is NULL or the divisor is 0."""
    return F.when(denominator != 0, (numerator / denominator).cast(RATE))


def round_minor(c: Column) -> Column:
    """A decimal amount in minor units rounded half-up to a whole unit, as bigint."""
    return F.round(c, 0).cast("bigint")


def within(diff: Column, tolerance: Decimal) -> Column:
    """``abs(diff) <= tolerance``; NULL when the difference is unknown."""
    return F.abs(diff) <= dec(tolerance)


def only(c: Column | str) -> Column:
    """Aggregate: the value when the group holds exactly one distinct non-NULL value, else NULL."""
    c = col_(c)
    return F.when(F.min(c) == F.max(c), F.min(c))


def single(c: Column | str, cond: Column) -> Column:
    """Aggregate: the value of the one row meeting ``cond``; NULL unless exactly one row does."""
    return F.when(F.count_if(cond) == 1, F.max(F.when(cond, col_(c))))


def strict_sum(c: Column | str, cond: Column | None = None) -> Column:
    """Aggregate: sum of ``c`` over rows meeting ``cond``; NULL if any of those rows is NULL.

    With no such rows the sum is NULL as well; callers coalesce where zero is meant.
    """
    c = col_(c)
    if cond is None:
        cond = F.lit(True)
    return F.when(F.count_if(cond & c.isNull()) == 0, F.sum(F.when(cond, c)))


def sum_or_zero(c: Column | str, type_: str = MONEY) -> Column:
    """Aggregate: sum skipping NULLs, zero when nothing is summed."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(type_)


def count_int(cond: Column | None = None) -> Column:
    """Aggregate: row count (optionally of rows meeting ``cond``) as int."""
    if cond is None:
        return F.count(F.lit(1)).cast("int")
    return F.count_if(cond).cast("int")
