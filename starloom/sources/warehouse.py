"""Named Parquet tables with atomic commits.

Overwriting a Parquet folder exposes partial data to readers and loses the table if the job fails.
Data is therefore only written to new folders, and a small release manifest lists the folders that
make up each table. Renaming the next manifest into place atomically commits any number of tables,
together with the progress of the job that wrote them:

    <root>/<table>/<unique name>/[apart=<true or false>/][part=<value>/]*.parquet
    <root>/_releases/0000000007.json

Nothing is ever deleted. Only one application may write to a warehouse at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import groupby
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.folders import Folder
from starloom.schema import Schema, to_ddl, create_local_df
from starloom.scratch import create_scratch_folder
from starloom.session import small_splits

# Hashed keys are hex strings, which zstd compresses by half and Snappy does not compress.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

PARTITION_COLUMN = "part"
# Matches the suffix of a data folder path: its unique name and any partition subfolders.
DATA_FOLDER_PATTERN = r"/[0-9a-f]{32}((?:/a?part=[^/]*)*)$"

# High-water mark of a recurring step: a number, a timestamp, or None before its first commit.
Position = int | datetime | None


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Its folders are immutable, so it stays readable after it is replaced."""

    schema: Schema
    folders: tuple[str, ...] = ()

    def plus(self, other: TableVersion) -> TableVersion:
        """Return this version with the folders of `other` added."""
        return TableVersion(self.schema, self.folders + other.folders)

    def minus(self, other: TableVersion) -> TableVersion:
        """Return this version without the folders of `other`."""
        return self.only(set(self.folders) - set(other.folders))

    def only(self, folders: Iterable[str]) -> TableVersion:
        """Return a version with the same schema and only the given folders."""
        return TableVersion(self.schema, tuple(sorted(folders)))

    def without_column(self, column: str) -> TableVersion:
        """Return a version over the same files with `column` dropped from the read schema."""
        schema = {
            name: data_type for name, data_type in self.schema.items() if name != column
        }
        return TableVersion(schema, self.folders)

    def partition(self, value: object) -> TableVersion:
        """Return this version pruned to the given partition value."""
        return self.only(
            path
            for path in self.folders
            if path.endswith(f"/{PARTITION_COLUMN}={value}")
        )

    def partitions(self) -> list[TableVersion]:
        """Group the folders by partition values and return one version per group."""
        groups = groupby(sorted(self.folders, key=_subfolders), _subfolders)
        return [self.only(folders) for _, folders in groups]


def _subfolders(folder: str) -> str:
    match = re.search(DATA_FOLDER_PATTERN, folder)
    return match[1] if match else ""


class Warehouse:
    """The tables under `root`, as of the latest release when opened plus this instance's commits.

    `name` prefixes the catalog namespaces in which its tables and views are published.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "retail"):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.name = name
        self._releases = Folder(spark, f"{self.root}/_releases")
        self._lock = Lock()
        self._number = 0
        self._tables: dict[str, TableVersion] = {}
        self._progress: dict[str, Position] = {}
        self._open_newest_release()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with its own namespaces, deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark), f"scratch_{uuid4().hex[:12]}")

    def reopened(self) -> Warehouse:
        """Return a new instance loaded from storage, as after an application restart."""
        return Warehouse(self.spark, self.root, self.name)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def version(self, table: str, if_missing: Schema | None = None) -> TableVersion:
        """Return the current version. Given an `if_missing` schema, an unknown table is empty."""
        if table in self._tables:
            return self._tables[table]
        if if_missing is None:
            raise KeyError(f"No table {table} in {self.root}")
        return TableVersion(dict(if_missing))

    def scan(self, version: TableVersion) -> DataFrame:
        """Read a table version, whether or not it has been committed."""
        if not version.folders:
            return create_local_df(self.spark, [], version.schema)
        return self.spark.read.schema(to_ddl(version.schema)).parquet(*version.folders)

    def read(self, table: str, if_missing: Schema | None = None) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the result."""
        return self.scan(self.version(table, if_missing))

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | None = None,
        apart: Column | None = None,
    ) -> TableVersion:
        """Write `df` as a table version that is invisible to readers until it is committed.

        Within each partition, rows matching the `apart` predicate go to a separate folder.
        """
        partition_cols = {"apart": apart, PARTITION_COLUMN: partition_by}
        partition_cols = {
            name: expr for name, expr in partition_cols.items() if expr is not None
        }
        folders = [self._new_folder(table)]
        writer = (
            df.withColumns(partition_cols)
            .write.options(**PARQUET_OPTIONS)
            .partitionBy(*partition_cols)
        )
        # Use small splits for partitioned writes, since each task sorts its rows by partition.
        with small_splits(self.spark) if partition_cols else nullcontext():
            writer.parquet(folders[0])
        for column in partition_cols:
            children = (
                (parent, name)
                for parent in folders
                for name in Folder(self.spark, parent).names()
            )
            folders = [
                f"{path}/{name}"
                for path, name in children
                if name.startswith(f"{column}=")
            ]
        return TableVersion(dict(df.dtypes), tuple(folders))

    def merge_folders(self, table: str, partition: TableVersion) -> TableVersion:
        """Compact the given folders of one partition into a single new folder."""
        folder = self._new_folder(table) + _subfolders(partition.folders[0])
        self.scan(partition).hint("rebalance").write.options(**PARQUET_OPTIONS).parquet(
            folder
        )
        return partition.only([folder])

    def replace(
        self, table: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Create or replace a table, and read it back. `df` may read the table it replaces."""
        self.commit({table: self.write(table, df, partition_by)})
        return self.read(table)

    def commit(
        self,
        tables: Mapping[str, TableVersion],
        progress: Mapping[str, Position] | None = None,
    ) -> None:
        """Atomically commit the given table versions and step progress."""
        with self._lock:
            tables = {**self._tables, **tables}
            progress = {**self._progress, **(progress or {})}
            table_entries = {
                table: asdict(version) for table, version in tables.items()
            }
            manifest = {"tables": table_entries, "progress": progress}
            temp_name = f"{uuid4().hex}.draft"
            self._releases.write_text(
                temp_name, json.dumps(manifest, default=datetime.isoformat)
            )
            self._releases.rename(temp_name, f"{self._number + 1:010d}.json")
            self._number, self._tables, self._progress = (
                self._number + 1,
                tables,
                progress,
            )

    @property
    def release(self) -> int:
        """The number of commits so far."""
        return self._number

    def progress(self, step: str) -> Position:
        """Return the last committed position for a step."""
        return self._progress.get(step)

    def has_reached(self, step: str, position: int | datetime) -> bool:
        """Check whether the step was committed at or beyond `position`, and so must not rerun."""
        committed_position = self.progress(step)
        return committed_position is not None and committed_position >= position

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders. They can be deleted once no job or reader is running."""
        manifest_paths = {
            path for version in self._tables.values() for path in version.folders
        }
        referenced = {path.removesuffix(_subfolders(path)) for path in manifest_paths}
        tables = [
            name
            for name in Folder(self.spark, self.root).names()
            if name[0] not in "_."
        ]
        folders = [Folder(self.spark, f"{self.root}/{table}") for table in tables]
        all_paths = [
            f"{folder.path}/{name}" for folder in folders for name in folder.names()
        ]
        return [
            path
            for path in all_paths
            if re.search(DATA_FOLDER_PATTERN, path) and path not in referenced
        ]

    def _new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid4().hex}"

    def _open_newest_release(self) -> None:
        manifest_names = [
            name for name in self._releases.names() if name.endswith(".json")
        ]
        if not manifest_names:
            return
        manifest = json.loads(self._releases.read_text(manifest_names[-1]))
        self._number = int(manifest_names[-1].removesuffix(".json"))
        self._progress = {
            step: (
                datetime.fromisoformat(position)
                if isinstance(position, str)
                else position
            )
            for step, position in manifest["progress"].items()
        }
        self._tables = {
            table: TableVersion(version["schema"], tuple(version["folders"]))
            for table, version in manifest["tables"].items()
        }
