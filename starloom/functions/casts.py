"""Strict parsing of raw strings into numbers, dates and timestamps.

Spark's casts are lenient: they accept `2019-3` as a date and `1e3` as a decimal. Such values
indicate that a feed's format has changed, so each type here also requires an exact format match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import quoted, text_sql


@dataclass(frozen=True)
class TextType:
    """A Spark data type and the regex (`spelling`) a string must match to be parsed as it."""

    data_type: str
    spelling: str
    date_format: str | None = None

    def read_sql(self, expr: str) -> str:
        """Return SQL that parses the SQL expression `expr`, yielding null for invalid values."""
        if self.date_format:
            cast_sql = f"try_to_date(trim({expr}), {text_sql(self.date_format)})"
        else:
            cast_sql = f"try_cast({expr} AS {self.data_type})"
        return rf"CASE WHEN {expr} RLIKE r'\A(?:{self.spelling})\z' THEN {cast_sql} END"

    def read(self, column: str) -> Column:
        """Parse a string column, returning null for invalid values."""
        return F.expr(self.read_sql(quoted(column)))

    def may_be_in_year(self, column: str, year: int) -> Column:
        """Build a pushdown filter that keeps all date strings in `year`, and possibly others."""
        if self.date_format is None or "yyyy" in self.date_format:
            return F.col(column).contains(f"{year:04d}")
        return F.lit(True)

    def is_unreadable(self, column: str) -> Column:
        """Check whether a value is malformed or does not fit the type. False for nulls."""
        column_sql = quoted(column)
        return F.expr(
            f"{column_sql} IS NOT NULL AND {self.read_sql(column_sql)} IS NULL"
        )


_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

INTEGER = TextType("bigint", " *[+-]?[0-9]{1,18} *")
ISO_DATE = TextType("date", f" *{_DAY} *")
ISO_TIMESTAMP = TextType(
    "timestamp_ntz", _DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)


def decimal(precision: int, scale: int) -> TextType:
    """Return a type for plain decimal notation, rounded half away from zero to `scale` places."""
    return TextType(
        f"decimal({precision},{scale})", r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *"
    )


def formatted_date(date_format: str) -> TextType:
    """Return a type for non-ISO dates in a Spark datetime pattern such as `M/d/yyyy`."""
    return TextType("date", ".+", date_format)


def strict_cast(column: str, text_type: TextType) -> Column:
    """Cast a string column. An invalid value fails the job and is included in the error."""
    error_message = F.concat(
        F.lit(f"Cannot read {column} as {text_type.data_type}: "), column
    )
    raise_if_invalid = F.when(
        text_type.is_unreadable(column), F.raise_error(error_message)
    )
    return raise_if_invalid.otherwise(text_type.read(column))
