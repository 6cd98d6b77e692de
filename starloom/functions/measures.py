"""Aggregations for monetary amounts and quantities. Money is never computed in floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(30,2)"


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def money_total(amounts: Column | str) -> Column:
    """Return `total` cast to the decimal type that all reports use for monetary totals."""
    return total(amounts).cast(MONEY_TOTAL_TYPE)


def rounded_average(value_sum: Column, count: Column, scale: int) -> Column:
    """Return `value_sum / count`, rounded once, half away from zero, or null if `count` is 0.

    Spark's division already rounds to six decimal places, and double rounding can be off by a cent
    for large groups. Subtracting the remainder first makes the division exact to `scale + 1` places.
    """
    guard_digit_unit = F.lit(Decimal(1).scaleb(-scale - 1))
    truncated_sum = value_sum - value_sum % (count * guard_digit_unit)
    return F.when(count > 0, F.round(truncated_sum / count, scale))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is null or 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values, with a standard error below 1%.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), 14)
