"""Appends and upserts on warehouse tables that rewrite as little data as possible.

Each operation prepares the next table version and leaves the commit to the caller, so several
tables can be committed atomically. A batch with a mismatched schema is rejected before any write.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.folders import Folder
from starloom.operators.contracts import enforce_contract
from starloom.operators.incremental import upsert
from starloom.operators.joins import semi_join, without_key_in
from starloom.operators.screens import (
    KeyBloomFilter,
    should_prefilter,
    resolve_duplicates,
)
from starloom.schema import Schema
from starloom.session import run_concurrently
from starloom.sources.warehouse import DATA_FOLDER_PATTERN, TableVersion, Warehouse

# Maximum number of data folders per table partition.
MAX_FOLDERS = 16

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class PreparedUpsert:
    """An uncommitted upsert: the new table versions, the added rows and the rows they replace."""

    tables: Mapping[str, TableVersion]
    added: DataFrame
    replaced: DataFrame


def prepare_append(warehouse: Warehouse, table: str, batch: DataFrame) -> TableVersion:
    """Prepare a version with `batch` appended. Existing rows are only rewritten by compaction."""
    stored = warehouse.version(table, if_missing=dict(batch.dtypes))
    batch_version = warehouse.write(table, enforce_contract(batch, stored.schema))
    return compact_version(warehouse, table, stored.plus(batch_version))


def prepare_appends(
    warehouse: Warehouse, batches: Mapping[str, DataFrame]
) -> dict[str, TableVersion]:
    """Run `prepare_append` for several tables concurrently."""
    appends = [
        partial(prepare_append, warehouse, table, df) for table, df in batches.items()
    ]
    return dict(zip(batches, run_concurrently(warehouse.spark, *appends)))


def compact_version(
    warehouse: Warehouse, table: str, version: TableVersion
) -> TableVersion:
    """Compact a table version to at most `MAX_FOLDERS` folders per partition.

    The smallest folders are merged, up to the last that is no larger than all smaller ones
    combined. Each rewrite roughly doubles the size of a row's folder, so rows are rarely rewritten.
    """
    for partition in version.partitions():
        if (excess := len(partition.folders) - MAX_FOLDERS) > 0:
            sizes, folders = zip(
                *sorted(zip(_sizes(warehouse, partition), partition.folders))
            )
            prefix_sums = accumulate(sizes, initial=0)
            merge_indices = [
                i
                for i, (size, total) in enumerate(zip(sizes, prefix_sums))
                if size <= total
            ]
            to_merge = partition.only(folders[: max([excess, *merge_indices]) + 1])
            version = version.minus(to_merge).plus(
                warehouse.merge_folders(table, to_merge)
            )
    return version


def prepare_upsert(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    key: Sequence[str],
    partition_by: Column | None = None,
    overlap_predicate: str | None = None,
    apart: Column | None = None,
) -> PreparedUpsert:
    """Prepare a copy-on-write upsert: drop rows whose key is in `batch`, then add all of `batch`.

    Only folders containing a replaced row are rewritten, and finding them requires a join. If all
    rows with a shared key satisfy a known SQL condition, pass it as `overlap_predicate` to find the
    folders with a filter instead, concurrently with the batch write. Use `apart` to isolate rows
    that the next batch may replace. If any row may be replaced, use a `KeyedTable`.
    """
    stored = warehouse.version(table, if_missing=dict(batch.dtypes))
    write = partial(warehouse.write, table, partition_by=partition_by, apart=apart)
    write_batch = partial(write, enforce_contract(batch, stored.schema))
    bloom_filter = None

    def prefilter(df: DataFrame) -> DataFrame:
        return bloom_filter.suspects(df, key) if bloom_filter else df

    def find_replaced_rows(df: DataFrame) -> DataFrame:
        return semi_join(prefilter(df), batch_keys_df, key)

    if overlap_predicate is None:
        batch_version = write_batch()
        scans = [warehouse.scan(stored), warehouse.scan(batch_version)]
        if stored.folders and should_prefilter(*scans):
            bloom_filter = KeyBloomFilter.of_repeats(scans, key).stored()
        batch_keys_df = prefilter(warehouse.scan(batch_version))
        affected = _find_matching_folders(warehouse, stored, find_replaced_rows)
    else:
        find_affected = partial(
            _find_matching_folders,
            warehouse,
            stored,
            lambda df: df.filter(overlap_predicate),
        )
        batch_version, affected = run_concurrently(
            warehouse.spark, write_batch, find_affected
        )
        batch_keys_df = warehouse.scan(batch_version).filter(overlap_predicate)

    affected_df = warehouse.scan(affected)
    version = stored.minus(affected).plus(batch_version)
    if affected.folders:
        unmatched_df = without_key_in(prefilter(affected_df), batch_keys_df, key)
        version = version.plus(
            write(
                unmatched_df.union(bloom_filter.cleared(affected_df, key))
                if bloom_filter
                else unmatched_df
            )
        )
    tables = {table: compact_version(warehouse, table, version)}
    return PreparedUpsert(
        tables, warehouse.scan(batch_version), find_replaced_rows(affected_df)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upserts write only the batch, regardless of key distribution.

    Batches are appended to a separate change table, `<name>_changes`. For each key, reads return
    the rows from the latest batch containing it. Once the change table is as large as the base
    table, it is merged into the base table.
    """

    warehouse: Warehouse
    name: str
    key: Sequence[str]
    schema: Schema
    partition_by: Column | None = None

    def read(self) -> DataFrame:
        if not self._changes.folders:
            return self.warehouse.scan(self._settled)
        return resolve_duplicates(self._merged, self._scans(), self.key)

    def screen_for(self, batch: DataFrame) -> KeyBloomFilter:
        """Build a Bloom filter for keys that `batch` shares with this table or contains twice."""
        return KeyBloomFilter.of_repeats([batch, *self._scans()], self.key)

    def read_suspects(self, bloom_filter: KeyBloomFilter) -> DataFrame:
        """Return the rows of `read` whose keys may be in the Bloom filter."""
        return self._merged(
            *[bloom_filter.suspects(df, self.key) for df in self._scans()]
        )

    def versions(self) -> dict[str, TableVersion]:
        """Return the current versions of the base table and the change table."""
        return {self.name: self._settled, self._changes_table: self._changes}

    def prepare_upsert(self, batch: DataFrame) -> PreparedUpsert:
        """Prepare an upsert: supersede rows whose key is in `batch` and add all of `batch`."""
        warehouse = self.warehouse
        batch = enforce_contract(batch, self._settled.schema)
        if not self._settled.folders:
            tables = self.prepare_replace(batch)
            added_df = warehouse.scan(tables[self.name])
        else:
            base_size, changes_size = (
                sum(_sizes(warehouse, v)) for v in self.versions().values()
            )
            tables = (
                self._prepare_fold() if changes_size >= base_size else self.versions()
            )
            numbered_df = batch.withColumn(
                _BATCH_COLUMN, F.lit(warehouse.release).cast("bigint")
            )
            batch_version = warehouse.write(self._changes_table, numbered_df)
            pending = tables[self._changes_table].plus(batch_version)
            tables[self._changes_table] = compact_version(
                warehouse, self._changes_table, pending
            )
            added_df = warehouse.scan(batch_version.without_column(_BATCH_COLUMN))
        return PreparedUpsert(tables, added_df, self._replaced_by(added_df))

    def prepare_replace(
        self, df: DataFrame, apart: Column | None = None
    ) -> dict[str, TableVersion]:
        """Prepare versions that overwrite the base table with `df` and clear the change table."""
        return self._without_changes(
            self.warehouse.write(self.name, df, self.partition_by, apart)
        )

    def fold(self) -> None:
        """Merge pending changes into the base table, for jobs that access its folders directly."""
        if self._changes.folders:
            self.warehouse.commit(self._prepare_fold())

    @property
    def _changes_table(self) -> str:
        return f"{self.name}_changes"

    @property
    def _settled(self) -> TableVersion:
        return self.warehouse.version(self.name, if_missing=self.schema)

    @property
    def _changes(self) -> TableVersion:
        return self.warehouse.version(
            self._changes_table, {**self.schema, _BATCH_COLUMN: "bigint"}
        )

    def _scans(self) -> list[DataFrame]:
        return [self.warehouse.scan(version) for version in self.versions().values()]

    def _merged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if not self._changes.folders:
            return base_df
        return upsert(base_df, self._latest(changes_df), self.key)

    def _replaced_by(self, batch: DataFrame) -> DataFrame:
        scans = self._scans()
        if not should_prefilter(*scans):
            return semi_join(self._merged(*scans), batch, self.key)
        bloom_filter = self.screen_for(batch)
        return semi_join(
            self.read_suspects(bloom_filter),
            bloom_filter.suspects(batch, self.key),
            self.key,
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        max_batch_df = changes_df.groupBy(*self.key).agg(
            F.max(_BATCH_COLUMN).alias(_BATCH_COLUMN)
        )
        return semi_join(changes_df, max_batch_df, max_batch_df.columns).drop(
            _BATCH_COLUMN
        )

    def _prepare_fold(self) -> dict[str, TableVersion]:
        latest_df = resolve_duplicates(
            self._latest, [self.warehouse.scan(self._changes)], self.key
        )
        prepared = prepare_upsert(
            self.warehouse, self.name, latest_df, self.key, self.partition_by
        )
        return self._without_changes(prepared.tables[self.name])

    def _without_changes(self, base_version: TableVersion) -> dict[str, TableVersion]:
        empty_changes = TableVersion({**base_version.schema, _BATCH_COLUMN: "bigint"})
        return {self.name: base_version, self._changes_table: empty_changes}


def _sizes(warehouse: Warehouse, version: TableVersion) -> list[int]:
    return [Folder(warehouse.spark, path).size() for path in version.folders]


def _find_matching_folders(
    warehouse: Warehouse, stored: TableVersion, choose: Callable[[DataFrame], DataFrame]
) -> TableVersion:
    """Find the folders containing rows selected by `choose`, matching on unique path suffixes."""
    if not stored.folders:
        return stored
    matched_df = choose(
        warehouse.scan(stored).withColumn("_file", F.col("_metadata.file_path"))
    )
    suffix = F.regexp_extract(
        F.regexp_replace("_file", "/[^/]+$", ""), f"{DATA_FOLDER_PATTERN}|/[^/]+$", 0
    )
    suffixes = tuple(name for (name,) in matched_df.select(suffix).distinct().collect())
    return stored.only(path for path in stored.folders if path.endswith(suffixes))
