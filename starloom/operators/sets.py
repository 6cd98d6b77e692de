"""Union and diff operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import with_next_timestamp
from starloom.operators.screens import KeyBloomFilter, should_prefilter, key_hash
from starloom.schema import quoted
from starloom.scratch import materialize


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a `label_col` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def count_rows_by_side(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row, over the columns of `old`, with its `old_count` and `new_count`."""
    return _aggregate_side_counts(
        union_with_label("_side", {"old": old, "new": new.select(*old.columns)})
    )


def row_hash_columns(columns: Sequence[str]) -> list[Column]:
    """Return the `_digest` and `_check` columns, which form a 128-bit row hash for comparisons."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    hash_args = [f"{name} IS NULL, {name}" for name in map(quoted, reversed(columns))]
    return [
        key_hash(columns).alias("_digest"),
        F.expr(f"xxhash64({', '.join(hash_args)}) AS _check"),
    ]


def diff_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows that occur more (`side` is 'added') or less ('removed') in `new` than in `old`.

    The comparison is null-safe and uses the columns of `old`. `row_count` is the absolute count
    difference. Both directions share a single shuffle. Large tables are first compared by
    `row_hash_columns` to avoid shuffling the rows they have in common.
    """
    key, new = old.columns, new.select(*old.columns)
    if old.dtypes == new.dtypes and should_prefilter(old, new):
        hash_counts = count_rows_by_side(
            old.select(*row_hash_columns(key)), new.select(*row_hash_columns(key))
        )
        bloom_filter = KeyBloomFilter.of_hashes(
            _diff_from_counts(hash_counts).select("_digest")
        )
        old = bloom_filter.suspects(old, key)
        new = bloom_filter.suspects(new, key)
    return _diff_from_counts(count_rows_by_side(old, new))


def diff_consecutive_batches(
    df: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Diff consecutive batches as in `diff_tables`, labelled with the newer batch's `time_col`."""
    batches = materialize(
        with_next_timestamp(df.select(time_col).distinct(), [], time_col, "_next")
    )
    side_labels = F.array(
        F.struct(F.lit("new").alias("_side"), F.col(time_col)),
        F.struct(F.lit("old").alias("_side"), F.col("_next").alias(time_col)),
    )
    exploded_df = df.join(batches, time_col).select(F.inline(side_labels), *columns)
    return _diff_from_counts(
        _aggregate_side_counts(
            exploded_df.filter(F.col(time_col) > batches.agg(F.min(time_col)).scalar())
        )
    )


def _aggregate_side_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.drop("_side").columns).agg(
        F.count_if(F.col("_side") == "old").alias("old_count"),
        F.count_if(F.col("_side") == "new").alias("new_count"),
    )


def _diff_from_counts(counts_df: DataFrame) -> DataFrame:
    delta = F.col("new_count") - F.col("old_count")
    side = F.when(delta > 0, "added").otherwise("removed")
    diff_df = counts_df.filter(delta != 0).withColumns(
        {"side": side, "row_count": F.abs(delta)}
    )
    return diff_df.drop("old_count", "new_count")
