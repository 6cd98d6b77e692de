"""Bloom filter prefiltering to avoid shuffling rows that cannot match any other row.

Few orders are ever re-sent, corrected or withdrawn, yet finding them with a join or aggregation
shuffles every column of every row. A `KeyBloomFilter` holds the relevant keys, so only candidate
rows go through the exact operation and the rest skip the shuffle. False positives cost time but
never change the result, so the filter's size can be bounded regardless of the number of keys.

A prefiltered table is scanned more than once, so it must be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.folders import Folder
from starloom.schema import to_sql_list, quoted
from starloom.scratch import materialize
from starloom.session import get_broadcast_threshold


def should_prefilter(*tables: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the input files exceed the broadcast threshold."""
    threshold = get_broadcast_threshold(tables[0].sparkSession)
    return threshold >= 0 and files_exceed(threshold, *tables)


def files_exceed(max_bytes: int, *tables: DataFrame) -> bool:
    """Return whether the total size of the tables' input files exceeds `max_bytes`."""
    spark = tables[0].sparkSession
    sizes = (
        Folder(spark, unquote(file)).size() for df in tables for file in df.inputFiles()
    )
    return any(total > max_bytes for total in accumulate(sizes))


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns for a Bloom filter. Tables sharing a filter need matching key types."""
    return F.expr(f"xxhash64({to_sql_list(key)})")


@dataclass(frozen=True)
class KeyBloomFilter:
    """A null-safe Bloom filter over keys, with few false positives and no false negatives."""

    words: DataFrame

    @classmethod
    def of_hashes(cls, hashes: DataFrame) -> KeyBloomFilter:
        """Build a filter from a single-column DataFrame of `key_hash` values."""
        word_index, mask = _bloom_position(F.col("_hash"))
        by_word = hashes.toDF("_hash").groupBy(word_index.alias("_word"))
        return cls(by_word.agg(F.bit_or(mask).alias("_bits")))

    @classmethod
    def of_repeats(
        cls, tables: Iterable[DataFrame], key: Sequence[str]
    ) -> KeyBloomFilter:
        """Build a filter of the duplicate keys in the union of `tables`."""
        hashes = _union(df.select(key_hash(key).alias("_hash")) for df in tables)
        return cls.of_hashes(
            hashes.groupBy("_hash").count().filter("count > 1").drop("count")
        )

    def stored(self) -> KeyBloomFilter:
        """Return a materialized copy of the filter for reuse."""
        return KeyBloomFilter(materialize(self.words))

    def suspects(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key might be in the filter. Equal keys get the same result."""
        return df.filter(self._holds(key))

    def cleared(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.filter(~self._holds(key))

    def _holds(self, key: Sequence[str]) -> Column:
        # Unlike a join, a subquery is pushed down to the scan, so each row is staged only in its
        # own branch of the plan.
        word_index, mask = _bloom_position(
            F.xxhash64(*[F.col(quoted(name)).outer() for name in key])
        )
        is_set = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
        return F.broadcast(self.words).filter(is_set).exists()


def resolve_duplicates(
    resolve: Callable[..., DataFrame], tables: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Compute `resolve(*tables)`, passing it only candidate duplicates when the inputs are large.

    `resolve` must return rows with a unique key unchanged.
    """
    if not should_prefilter(*tables):
        return resolve(*tables)
    bloom_filter = KeyBloomFilter.of_repeats(tables, key)
    resolved_df = resolve(*[bloom_filter.suspects(df, key) for df in tables])
    unique_dfs = [
        bloom_filter.cleared(df, key).select(*map(quoted, resolved_df.columns))
        for df in tables
    ]
    return _union([resolved_df, *unique_dfs])


def _bloom_position(hash_value: Column) -> tuple[Column, Column]:
    """Map a hash to one of 2^20 word indexes and a mask of up to three bits.

    The false positive rate is about 2% at six million keys.
    """
    positions = [
        F.shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    ]
    return F.shiftrightunsigned(hash_value, 44), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.union(b), tables)
