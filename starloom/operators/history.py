"""Views and audits over an SCD Type 2 history table.

Each run adds at most one version per key, so window partitions by key stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.predicates import flag
from starloom.functions.times import timestamp_literal

# Sentinel end date for open versions, so range predicates need no null check.
OPEN_END = datetime(2099, 12, 31)


def history_view(snapshot: DataFrame) -> DataFrame:
    """Add an `is_current` flag to a snapshot and fill null `valid_to` values with `OPEN_END`."""
    return snapshot.withColumns(
        {
            "is_current": flag(F.col("valid_to").isNull()),
            "valid_to": F.coalesce("valid_to", timestamp_literal(OPEN_END)),
        }
    )


def current_view(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter(F.col("is_current") == 1).drop("is_current")


def annotate_versions(history: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Add `recency`, `previous_value` and `reason` to each version.

    `recency` is 1 for a key's latest version. `previous_value` is `column` in the previous version.
    `reason` is 'first' for the initial version, 'returned' after a gap, and 'changed' otherwise.
    """
    key_window = Window.partitionBy(*key).orderBy("valid_from")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_number = F.row_number().over(key_window)
    version_count = F.count("*").over(full_window)
    reason = (
        F.when(version_number == 1, "first")
        .when(F.col("valid_from") > F.lag("valid_to").over(key_window), "returned")
        .otherwise("changed")
    )
    return history.withColumns(
        {
            "recency": (version_count - version_number + 1).cast("int"),
            "previous_value": F.lag(column).over(key_window),
            "reason": reason,
        }
    )


def change_log(
    history: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per version and changed column, with the old and new values as strings."""
    previous_row = F.lag(F.struct(*columns)).over(
        Window.partitionBy(*key).orderBy("valid_from")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"_earlier.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in columns
    ]
    return (
        history.withColumn("_earlier", previous_row)
        .filter(F.col("_earlier").isNotNull())
        .select(
            *key,
            F.col("valid_from").alias("changed_at"),
            F.inline(F.array(*comparisons)),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def integrity_report(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row of integrity metrics. `multi_open_keys` and `overlap_count` should be 0."""
    key_window = Window.partitionBy(*key).orderBy(
        "valid_from", "is_current", "valid_to"
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated_df = history.withColumns(
        {
            "is_first": F.row_number().over(key_window) == 1,
            "open_versions": F.sum("is_current").over(full_window),
            "previous_end": F.lag("valid_to").over(key_window),
        }
    )
    is_first = F.col("is_first")
    open_versions = F.col("open_versions")
    start = F.col("valid_from")
    return annotated_df.agg(
        F.count_if(is_first).alias("key_count"),
        F.count("*").alias("version_count"),
        F.count_if(is_first & (open_versions == 0)).alias("closed_keys"),
        F.count_if(is_first & (open_versions > 1)).alias("multi_open_keys"),
        F.count_if(F.col("valid_to") <= start).alias("empty_versions"),
        F.count_if(start > F.col("previous_end")).alias("gap_count"),
        F.count_if(start < F.col("previous_end")).alias("overlap_count"),
    )
