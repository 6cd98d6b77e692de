"""Helpers for timestamp_ntz values that are independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import quoted


def time_sql(moment: datetime | None) -> str:
    """Return the SQL for a timestamp_ntz literal."""
    return (
        "CAST(NULL AS timestamp_ntz)" if moment is None else f"TIMESTAMP_NTZ '{moment}'"
    )


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a timestamp_ntz literal. `F.lit` would convert it using the local time zone."""
    return F.expr(time_sql(moment))


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Build an array literal from a small number of timestamps, such as a schedule."""
    return F.expr(
        f"CAST(array({', '.join(map(time_sql, timestamps))}) AS array<timestamp_ntz>)"
    )


def timestamps_at_or_after(start_col: str, timestamps: Iterable[datetime]) -> Column:
    """Return the timestamps at or after each row's `start_col`, as an ascending array."""
    return F.filter(
        timestamp_array(sorted(timestamps)), lambda ts: ts >= F.col(start_col)
    )


def first_timestamp_at_or_after(
    start_col: str, timestamps: Iterable[datetime]
) -> Column:
    """Return the earliest timestamp at or after each row's `start_col`, or null if none exists."""
    literals = map(time_sql, sorted(timestamps))
    candidates = [
        f"if({quoted(start_col)} <= {literal}, {literal}, NULL)" for literal in literals
    ]
    return F.expr(f"coalesce({', '.join([*candidates, time_sql(None)])})")


def format_timestamp(column: str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS.

    `date_format` would shift timestamps that fall in a DST gap in the session time zone.
    """
    string_sql = f"string({quoted(column)})"
    return F.expr(
        f"rpad({string_sql} || if(contains({string_sql}, '.'), '', '.'), 26, '0')"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(24,6)")
