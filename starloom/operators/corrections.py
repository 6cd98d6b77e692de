"""Bulk corrections. Corrected rows get a new timestamp so that incremental jobs pick them up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedupe import dedupe
from starloom.operators.joins import lookup
from starloom.operators.screens import KeyBloomFilter, should_prefilter, key_hash


def update_where(
    df: DataFrame,
    condition: Column,
    values: Mapping[str, Column],
    changed_at: Column,
    timestamp_col: str = "updated_at",
) -> DataFrame:
    """Set `values` and the timestamp on rows matching the condition, like a SQL UPDATE."""
    updates = {**values, timestamp_col: changed_at}
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def apply_corrections(
    df: DataFrame,
    corrections: DataFrame,
    key: Sequence[str],
    sets: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply each key's latest correction to all rows with that key.

    `sets` maps a column of `df` to the column of `corrections` that holds its new value, which may
    be null. The latest correction is the greatest by `order_by`, whose first column is its
    timestamp. If `corrections` is too large to broadcast, only rows that may match are shuffled.
    """
    latest = dedupe(corrections, key, order_by)
    lookup_df = latest.select(
        *key, F.struct(order_by[0], *sets.values()).alias("_correction")
    )
    correction = F.col("_correction")

    def apply_updates(target_df: DataFrame) -> DataFrame:
        return update_where(
            lookup(target_df, lookup_df, list(key)),
            correction.isNotNull(),
            {column: correction[source_col] for column, source_col in sets.items()},
            changed_at=correction[order_by[0]],
        ).select(*df.columns)

    key_types_match = df.select(*key).dtypes == corrections.select(*key).dtypes
    if not (key_types_match and should_prefilter(corrections)):
        return apply_updates(df)
    bloom_filter = KeyBloomFilter.of_hashes(corrections.select(key_hash(key))).stored()
    return apply_updates(bloom_filter.suspects(df, key)).union(
        bloom_filter.cleared(df, key)
    )
