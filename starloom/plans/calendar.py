"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates
from starloom.functions.dates import (
    FixedDateHoliday,
    HolidayRule,
    NthWeekdayHoliday,
    IsoWeekHoliday,
)
from starloom.functions.keys import date_key
from starloom.operators.checks import RowCheck
from starloom.operators.sets import diff_tables, union_all
from starloom.schema import create_local_df

# Date range of the mart's calendar. Reports exclude orders placed or shipped outside it.
FIRST_DAY = date(2017, 1, 1)
LAST_DAY = date(2020, 12, 31)

# Holidays flagged by the mart. Floating holidays are approximated by a fixed date or ISO week.
MART_HOLIDAYS = (
    FixedDateHoliday(1, 1),
    FixedDateHoliday(1, 18),
    FixedDateHoliday(5, 31),
    FixedDateHoliday(6, 19),
    FixedDateHoliday(7, 4),
    IsoWeekHoliday(9, dates.SUNDAY, week=35),
    IsoWeekHoliday(9, dates.MONDAY, week=35),
    FixedDateHoliday(11, 11),
    IsoWeekHoliday(11, dates.THURSDAY, week=48),
    FixedDateHoliday(12, 25),
)

# The same holidays on their actual dates.
TRUE_HOLIDAYS = (
    FixedDateHoliday(1, 1),
    NthWeekdayHoliday(1, dates.MONDAY, nth=3),
    NthWeekdayHoliday(5, dates.MONDAY, nth=dates.LAST),
    FixedDateHoliday(6, 19),
    FixedDateHoliday(7, 4),
    NthWeekdayHoliday(9, dates.MONDAY, nth=1),
    FixedDateHoliday(11, 11),
    NthWeekdayHoliday(11, dates.THURSDAY, nth=4),
    FixedDateHoliday(12, 25),
)

# By definition, ISO week N is the week that contains the Nth Thursday of the year.
ISO_WEEK_CHECK = RowCheck(
    "iso_week",
    "wk_of_yr",
    "NOT wk_of_yr <=> ceil(dayofyear(date_add(date_day, 3 - weekday(date_day))) / 7)",
)

# Manually verified dates that the model must reproduce before a calendar is published.
_SAMPLE_SCHEMA = {
    "date_day": "date",
    "date_id": "int",
    "quarter_of_yr": "int",
    "wk_of_yr": "int",
    "day_of_wk": "int",
    "day_name": "string",
    "weekend_flag": "int",
    "holiday_flag": "int",
}
_SAMPLE_DAYS = [
    (date(2017, 1, 1), 20170101, 1, 52, 0, "sunday", 1, 1),
    (date(2018, 9, 2), 20180902, 3, 35, 0, "sunday", 1, 1),
    (date(2018, 12, 31), 20181231, 4, 1, 1, "monday", 0, 0),
    (date(2019, 11, 28), 20191128, 4, 48, 4, "thursday", 0, 1),
    (date(2020, 2, 29), 20200229, 1, 9, 6, "saturday", 1, 0),
    (date(2020, 6, 19), 20200619, 2, 25, 5, "friday", 0, 1),
]


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one `date_day` row per day from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE '{start_date.isoformat()}', int(id)) AS date_day"
    )


def add_calendar_attributes(
    date_spine: DataFrame, holidays: Sequence[HolidayRule] = MART_HOLIDAYS
) -> DataFrame:
    """Return each `date_day` with its date key, date parts, and weekend and holiday flags."""
    date_col = "date_day"
    return date_spine.select(
        date_key(date_col).alias("date_id"),
        date_col,
        F.year(date_col).alias("yr"),
        F.quarter(date_col).alias("quarter_of_yr"),
        F.month(date_col).alias("mth"),
        F.weekofyear(date_col).alias("wk_of_yr"),
        dates.day_of_week(date_col).alias("day_of_wk"),
        dates.day_name(date_col).alias("day_name"),
        dates.weekend_flag(date_col).alias("weekend_flag"),
        dates.holiday_flag(date_col, holidays).alias("holiday_flag"),
    )


def dim_date(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    holidays: Sequence[HolidayRule] = MART_HOLIDAYS,
) -> DataFrame:
    """Build the mart's date dimension."""
    return add_calendar_attributes(
        build_date_spine(spark, start_date, end_date), holidays
    )


def build_calendar_for_orders(
    orders: DataFrame, holidays: Sequence[HolidayRule]
) -> DataFrame:
    """Build a calendar of full years covering the staged orders' order and ship dates."""
    first_year, last_year = orders.agg(
        F.year(F.min(F.least("order_date", "ship_date"))),
        F.year(F.max(F.greatest("order_date", "ship_date"))),
    ).first()
    spark = orders.sparkSession
    if first_year is None:
        return add_calendar_attributes(
            create_local_df(spark, [], {"date_day": "date"}), holidays
        )
    date_spine = build_date_spine(
        spark, date(first_year, 1, 1), date(last_year, 12, 31)
    )
    return add_calendar_attributes(date_spine, holidays)


def find_calendar_errors(calendar: DataFrame) -> DataFrame:
    """Return sample dates the model fails to reproduce and calendar dates with a wrong ISO week."""
    expected = create_local_df(calendar.sparkSession, _SAMPLE_DAYS, _SAMPLE_SCHEMA)
    mismatches = diff_tables(expected, add_calendar_attributes(expected))
    return union_all(
        df.select("date_day")
        for df in (mismatches, ISO_WEEK_CHECK.violations(calendar))
    )
