"""Joins that tolerate skewed keys on the left side.

Spark broadcasts the right side if it estimates it to be small enough. Otherwise the join is
shuffled, and adaptive query execution (AQE) splits skewed partitions across tasks, but only if both
sides read directly from the join's own shuffle. A right side that was just grouped by the join key
is not reshuffled, which silently disables skew handling. These helpers keep it enabled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schema import quoted


def lookup(
    df: DataFrame, table: DataFrame, on: list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join `df` to `table`, preserving skew handling even if `table` is grouped by the join key."""
    return df.join(table.hint("rebalance"), on, how)


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key exists in `other`, using a null-safe semi join."""
    return _filter_by_keys(df, other, key, "left_semi")


def without_key_in(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is absent from `other`, using a null-safe anti join."""
    return _filter_by_keys(df, other, key, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    # A null-safe join partitions on different expressions than `distinct`, forcing a new shuffle.
    aliases = {quoted(name): quoted(f"_other_{name}") for name in key}
    keys_df = other.selectExpr(
        *[f"{col} AS {alias}" for col, alias in aliases.items()]
    ).distinct()
    join_condition = " AND ".join(
        f"{col} <=> {alias}" for col, alias in aliases.items()
    )
    return df.join(keys_df, F.expr(join_condition), how)
