"""Column expressions for weekdays, weekends and holidays."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.predicates import flag
from starloom.schema import quoted

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(7)
LAST = -1

_DAY_NAMES = [
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
]


def day_of_week(date_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def day_name(date_col: str) -> Column:
    """Return the full English weekday name in lowercase."""
    return F.element_at(F.lit(_DAY_NAMES), F.dayofweek(date_col))


def weekend_flag(date_col: str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return flag(day_of_week(date_col).isin(SATURDAY, SUNDAY))


@dataclass(frozen=True)
class FixedDateHoliday:
    """A holiday on the same date every year."""

    month: int
    day: int

    def condition(self, date_sql: str) -> str:
        return f"month({date_sql}) = {self.month} AND day({date_sql}) = {self.day}"


@dataclass(frozen=True)
class IsoWeekHoliday:
    """A holiday on a given weekday of an ISO week, only in years when that day falls in `month`."""

    month: int
    weekday: int
    week: int

    def condition(self, date_sql: str) -> str:
        return f"{_month_weekday_sql(date_sql, self.month, self.weekday)} AND weekofyear({date_sql}) = {self.week}"


@dataclass(frozen=True)
class NthWeekdayHoliday:
    """A holiday on the nth occurrence of a weekday in a month. Use `LAST` for the last one."""

    month: int
    weekday: int
    nth: int

    def condition(self, date_sql: str) -> str:
        if self.nth == LAST:
            week_condition = f"date_add({date_sql}, 7) > last_day({date_sql})"
        else:
            week_condition = f"ceil(day({date_sql}) / 7) = {self.nth}"
        return f"{_month_weekday_sql(date_sql, self.month, self.weekday)} AND {week_condition}"


HolidayRule = FixedDateHoliday | IsoWeekHoliday | NthWeekdayHoliday


def holiday_flag(date_col: str, rules: Iterable[HolidayRule]) -> Column:
    """Return 1 for dates that match any holiday rule, otherwise 0."""
    return flag(
        F.expr(
            " OR ".join(rule.condition(quoted(date_col)) for rule in rules) or "false"
        )
    )


def _month_weekday_sql(date_sql: str, month: int, weekday: int) -> str:
    return f"month({date_sql}) = {month} AND dayofweek({date_sql}) - 1 = {weekday}"
