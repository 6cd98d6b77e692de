"""Point-in-time queries over rows with a validity interval of [`valid_from`, `valid_to`).

The interval is half-open, so only the newer version is valid at the instant of a change. A null
`valid_to` means the row is still valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.predicates import all_of
from starloom.functions.times import timestamp_array, timestamp_literal
from starloom.operators.dedupe import dedupe, keep_latest_timestamp
from starloom.operators.joins import lookup

IntervalColumns = tuple[str, str]
VALIDITY_COLUMNS: IntervalColumns = ("valid_from", "valid_to")


def is_valid_at(
    as_of_time: Column, interval: IntervalColumns = VALIDITY_COLUMNS
) -> Column:
    """Return a predicate for rows that are valid at `as_of_time`."""
    start, end = map(F.col, interval)
    return (start <= as_of_time) & (end.isNull() | (as_of_time < end))


def as_of(
    df: DataFrame, as_of_time: datetime, interval: IntervalColumns = VALIDITY_COLUMNS
) -> DataFrame:
    """Return the rows that were valid at `as_of_time`."""
    return df.filter(is_valid_at(timestamp_literal(as_of_time), interval))


def snapshots_as_of(
    df: DataFrame,
    as_of_times: Sequence[datetime],
    as_of_col: str,
    interval: IntervalColumns = VALIDITY_COLUMNS,
) -> DataFrame:
    """Return a snapshot for each of a few `as_of_times`, identified by a new `as_of_col` column."""
    if len(as_of_times) == 1:
        return as_of(df, as_of_times[0], interval).withColumn(
            as_of_col, timestamp_literal(as_of_times[0])
        )
    valid_times = F.filter(
        timestamp_array(as_of_times), lambda ts: is_valid_at(ts, interval)
    )
    return df.withColumn(as_of_col, F.explode(valid_times))


def latest_records_as_of(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    as_of_times: Sequence[datetime],
    as_of_col: str,
    interval: IntervalColumns = VALIDITY_COLUMNS,
) -> DataFrame:
    """Return each key's latest record by `time_col` at each of `as_of_times`, in a single scan.

    Rows with the same interval belong to the same snapshots, so they are reduced before exploding.
    """
    if len(as_of_times) == 1:
        valid_df = keep_latest_timestamp(
            snapshots_as_of(df, as_of_times, as_of_col, interval).drop(*interval),
            time_col,
        )
    else:
        valid_df = snapshots_as_of(
            keep_latest_timestamp(df, time_col), as_of_times, as_of_col, interval
        ).drop(*interval)
    return dedupe(valid_df, [*key, as_of_col], [time_col])


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    as_of_time: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the version valid at each row's `as_of_time`, or nulls if there is none.

    This is an equi-join on the key, so each row is compared only to its own key's few versions.
    """
    version_cols = dict.fromkeys([*columns, *VALIDITY_COLUMNS])
    versions = history.select(
        *[F.col(name).alias(f"_version_{name}") for name in key], *version_cols
    )
    keys_match = all_of(F.col(name) == F.col(f"_version_{name}") for name in key)
    return lookup(df, versions, keys_match & is_valid_at(as_of_time)).select(
        *df.columns, *columns
    )
