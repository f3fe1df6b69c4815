"""Calendar attributes for local dates and hours, and the Easter date calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, get, lit, make_date, month, next_day, when

from gridtide.functions.numbers import floor_div

# Meteorological seasons of three months each, starting in December.
SEASONS = ("winter", "spring", "summer", "autumn")
# In order of precedence, which is also the sort order in reports.
CALENDAR_TYPES = ("holiday", "weekend", "weekday")
FIRST_DAY_HOUR, LAST_DAY_HOUR = 6, 21


def iso_weekday(date: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return iso_weekday(date) >= 6


def season(date: Column) -> Column:
    """Return the meteorological season of the date."""
    return get(lit(list(SEASONS)), floor_div(month(date) % 12, 3).cast("int"))


def day_night(hour: Column) -> Column:
    """Return 'day' from 06:00 through 21:59, otherwise 'night'."""
    return when(hour.between(FIRST_DAY_HOUR, LAST_DAY_HOUR), "day").otherwise("night")


def calendar_type(date: Column, is_holiday: Column) -> Column:
    """Classify a date as 'holiday', 'weekend' or 'weekday', in that order of precedence.

    A null `is_holiday` is treated as false.
    """
    holiday, weekend, weekday = CALENDAR_TYPES
    return when(is_holiday, holiday).when(is_weekend(date), weekend).otherwise(weekday)


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter, the Sunday after the Paschal full moon (Lichtenberg, 1997)."""
    century = floor_div(year, 100)
    lunar_correction = (
        15 + floor_div(3 * century + 3, 4) - floor_div(8 * century + 13, 25)
    )
    cycle_year = year % 19
    moon_age = (19 * cycle_year + lunar_correction) % 30
    days_to_full_moon = moon_age - floor_div(moon_age + floor_div(cycle_year, 11), 29)
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_to_full_moon.cast("int")), "Sunday")
