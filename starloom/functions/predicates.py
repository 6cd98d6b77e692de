"""Helpers for combining conditions and converting them to flags and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of the conditions that are true, in input order."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
