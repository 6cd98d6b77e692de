"""Row deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.screens import resolve_duplicates
from starloom.schema import to_sql_list, quoted


def dedupe(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the greatest by `order_by`, then by the other columns in order.

    Null keys compare equal and nulls sort lowest. Every column is compared, so the result does not
    depend on row order. Using an aggregate rather than a window lets each task deduplicate locally
    before the shuffle, so a heavily skewed key costs no more than any other.
    """
    sort_columns = [
        *order_by,
        *[name for name in df.columns if name not in (*key, *order_by)],
    ]
    if len(sort_columns) == 1:
        return keep_latest_timestamp(df, sort_columns[0])
    deduped = df.groupBy(*key).agg(
        F.expr(f"max(struct({to_sql_list(sort_columns)})) AS _winner")
    )
    return deduped.selectExpr(
        *[
            quoted(name) if name in key else f"_winner.{quoted(name)}"
            for name in df.columns
        ]
    )


def dedupe_sparse(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply `dedupe` to a feed with few duplicates in the first key column.

    For large feeds, only those rows are sorted and shuffled; for the rest, only a hash is shuffled.
    """
    return resolve_duplicates(
        partial(dedupe, key=key, order_by=order_by), [df], key[:1]
    )


def keep_latest_timestamp(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Deduplicate rows that differ only in `timestamp_col`, keeping the latest.

    Unlike a whole-row comparison this needs no sort, so it is a cheap first step when the same few
    values are sent repeatedly.
    """
    group_columns = [name for name in df.columns if name != timestamp_col]
    return (
        df.groupBy(*group_columns)
        .agg(F.max(timestamp_col).alias(timestamp_col))
        .select(*df.columns)
    )


def extract_dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns` from a wide feed."""
    return df.select(*columns).distinct()


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Keep all rows with the table's maximum value of `column`, such as its latest load."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())
