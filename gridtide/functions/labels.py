"""Format report values as display labels for downstream charting tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, lit


def percent_label(percent: Column, digits: int = 1) -> Column:
    """Format a percentage, e.g. 12.34 as '12.3%'."""
    return concat(_format_fixed_point(percent, digits), lit("%"))


def share_label(share: Column) -> Column:
    """Format a fraction as a whole percentage, e.g. 0.42 as '42%'."""
    return percent_label(share * 100, digits=0)


def hours_label(hours: Column) -> Column:
    """Format a duration in hours, e.g. 4.5 as '4.5 h'."""
    return concat(_format_fixed_point(hours, 1), lit(" h"))


def runtime_label(hours: Column) -> Column:
    """2 becomes '2 h minimum runtime'."""
    return concat(hours.cast("string"), lit(" h minimum runtime"))


def _format_fixed_point(number: Column, digits: int) -> Column:
    return bround(number, digits).try_cast(f"decimal(30,{digits})").cast("string")
