"""Surrogate keys and date keys.

Both are computed from a row's own values, so loading a fact table needs no dimension lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import quoted


def surrogate_key(
    *columns: Column | str, sep: str = "-", null_token: str = "_null_"
) -> Column:
    """Return the MD5 hex digest of the values joined by `sep`. The result is never null.

    Values containing the separator can collide, e.g. ('a-b', 'c') and ('a', 'b-c').
    """
    null_literal = F.lit(null_token)
    return F.md5(
        F.concat_ws(
            sep,
            *[F.coalesce(_cast_to_string(column), null_literal) for column in columns],
        )
    )


def date_key(column: str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    date_sql = quoted(column)
    return F.expr(
        f"(year({date_sql}) * 100 + month({date_sql})) * 100 + day({date_sql})"
    )


def year_from_key(key: str) -> Column:
    """Extract the year from a yyyymmdd key."""
    return F.expr(f"int({quoted(key)} DIV 10000)")


def month_from_key(key: str) -> Column:
    """Extract the month from a yyyymmdd key."""
    return F.expr(f"int({quoted(key)} DIV 100 % 100)")


def date_from_key(key: str) -> Column:
    """Convert a yyyymmdd key to a date."""
    return F.make_date(year_from_key(key), month_from_key(key), F.col(key) % 100)


def _cast_to_string(column: Column | str) -> Column:
    return (
        F.expr(f"string({quoted(column)})")
        if isinstance(column, str)
        else column.cast("string")
    )
