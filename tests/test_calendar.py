from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.jobs.publish import prepare_calendar
from starloom.plans import calendar
from tests.support import at, column, make_df, rows

# Dates in 2024 with their expected quarter, weekday number and name, weekend flag and holiday flag.
KNOWN_DAYS = [
    (date(2024, 1, 1), 1, 1, "monday", 0, 1),
    (date(2024, 5, 31), 2, 5, "friday", 0, 1),
    (date(2024, 6, 1), 2, 6, "saturday", 1, 0),
    (date(2024, 6, 2), 2, 0, "sunday", 1, 0),
    (date(2024, 6, 19), 2, 3, "wednesday", 0, 1),
    (date(2024, 7, 4), 3, 4, "thursday", 0, 1),
    (date(2024, 9, 1), 3, 0, "sunday", 1, 1),
    (date(2024, 9, 2), 3, 1, "monday", 0, 0),
    (date(2024, 11, 11), 4, 1, "monday", 0, 1),
    (date(2024, 11, 28), 4, 4, "thursday", 0, 1),
    (date(2024, 12, 25), 4, 3, "wednesday", 0, 1),
]


def test_calendar_attributes_match_known_days(spark):
    calendar_df = calendar.add_calendar_attributes(
        make_df(spark, "date_day date", *KNOWN_DAYS)
    )
    assert rows(calendar_df.drop("date_id", "yr", "mth", "wk_of_yr")) == KNOWN_DAYS


def test_dim_date_matches_python_datetime(spark):
    date_rows = calendar.dim_date(spark).collect()
    assert len(date_rows) == 1461
    assert sum(day.weekend_flag for day in date_rows) == 417
    assert sum(day.holiday_flag for day in date_rows) == 35
    for row in date_rows:
        day = row.date_day
        assert (row.date_id, row.yr, row.mth) == (
            int(f"{day:%Y%m%d}"),
            day.year,
            day.month,
        )
        assert row.wk_of_yr == day.isocalendar().week


def test_true_holidays_follow_weekday_rules(spark):
    spine_df = calendar.build_date_spine(spark, date(2018, 1, 1), date(2018, 12, 31))
    holidays_df = calendar.add_calendar_attributes(
        spine_df, calendar.TRUE_HOLIDAYS
    ).filter("holiday_flag = 1")
    month_days = [date_id % 10000 for date_id in column(holidays_df, "date_id")]
    assert month_days == [101, 115, 528, 619, 704, 903, 1111, 1122, 1225]


def test_prepare_calendar_writes_custom_range_with_refresh_timestamp(warehouse):
    version = prepare_calendar(warehouse, at(5), date(1999, 12, 31), date(2000, 1, 1))
    stored_rows = rows(warehouse.scan(version), "date_id", "refreshed_at")
    assert stored_rows == [(19991231, at(5)), (20000101, at(5))]


def test_find_calendar_errors_detects_wrong_week_number(spark):
    wrong_week = F.expr("if(date_id = 20181231, 53, wk_of_yr)")
    errors_df = calendar.find_calendar_errors(
        calendar.dim_date(spark).withColumn("wk_of_yr", wrong_week)
    )
    assert rows(errors_df) == [(date(2018, 12, 31),)]


def test_prepare_calendar_raises_on_sample_date_mismatch(warehouse, monkeypatch):
    monkeypatch.setattr("starloom.functions.dates.weekend_flag", lambda day: F.lit(0))
    with pytest.raises(ValueError, match="calendar is wrong"):
        prepare_calendar(warehouse, at(5))
