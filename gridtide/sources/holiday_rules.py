"""Generate holiday calendars from yearly rules: a fixed date or a day offset from Easter Sunday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
)

from gridtide.functions.calendar import easter_sunday
from gridtide.functions.clock import parse_date
from gridtide.schemas import SCHEMAS

FIRST_YEAR, LAST_YEAR = 2020, 2026

# Nationwide holidays of Germany and Luxembourg: name, month, day, days after Easter, regions.
DE_LU_HOLIDAYS = (
    ("New Year's Day", 1, 1, None, ("DE", "LU")),
    ("Good Friday", None, None, -2, ("DE",)),
    ("Easter Monday", None, None, 1, ("DE", "LU")),
    ("Labor Day", 5, 1, None, ("DE", "LU")),
    ("Europe Day", 5, 9, None, ("LU",)),
    ("Ascension Day", None, None, 39, ("DE", "LU")),
    ("Whit Monday", None, None, 50, ("DE", "LU")),
    ("National Day", 6, 23, None, ("LU",)),
    ("Assumption Day", 8, 15, None, ("LU",)),
    ("German Unity Day", 10, 3, None, ("DE",)),
    ("All Saints' Day", 11, 1, None, ("LU",)),
    ("Christmas Day", 12, 25, None, ("DE", "LU")),
    ("Second Day of Christmas", 12, 26, None, ("DE",)),
    ("Saint Stephen's Day", 12, 26, None, ("LU",)),
)


def de_lu_rules(spark: SparkSession) -> DataFrame:
    """Return the built-in `holiday_rules` table for Germany and Luxembourg, valid from 2019."""
    rules = [(region, *rule) for *rule, regions in DE_LU_HOLIDAYS for region in regions]
    rows = [(rule_id, *rule, None, None) for rule_id, rule in enumerate(rules, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["holiday_rules"])


def expand_rules(
    rules: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Expand rules into a nationwide holiday calendar for an inclusive range of years.

    Holidays with the same date and region are merged into one row, with names joined by '; '. An
    Easter offset takes precedence over a fixed date. Dates that don't exist in a year are skipped.
    """
    start_year = greatest("first_year", lit(first_year))
    end_year = least("last_year", lit(last_year))
    movable_date = date_add(easter_sunday(col("year")), "easter_offset")
    fixed_date = parse_date(
        format_string("%04d-%02d-%02d", "year", "rule_month", "rule_day")
    )
    names = array_join(sort_array(collect_set("holiday_name")), "; ")
    return (
        rules.filter(start_year <= end_year)
        .withColumn("year", explode(sequence(start_year, end_year)))
        .withColumn("holiday_date", coalesce(movable_date, fixed_date))
        .filter(col("holiday_date").isNotNull())
        .groupBy("holiday_date", "region")
        .agg(names.alias("holiday_name"))
        .select(
            "holiday_date",
            "holiday_name",
            "region",
            lit(True).alias("is_nationwide"),
            lit("holiday_rules").alias("source"),
        )
    )
