"""Arithmetic helpers that preserve precision where possible and return null instead of failing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, explode, lit, pmod, try_divide

from gridtide.schemas import VALUE_TYPE


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def stored_value(number: Column) -> Column:
    """Round to six decimal places, ties away from zero. Return null for NaN or overflow."""
    return number.try_cast(VALUE_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, on a scale of 0 to 100."""
    return ratio(part * 100, total)


def exact_mean(decimal_col: Column | str) -> Column:
    """Aggregate the mean as a double, using an exact sum so it is independent of row order."""
    return ratio(F.sum(decimal_col), count(decimal_col))


def explode_literals(values: Iterable[int]) -> Column:
    """Generate one row per value in a small list of literals."""
    return explode(lit(list(values)))
