"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Its `path` is fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        input_path = self._hadoop_path(path)
        self._files = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(input_path)
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fails if it exists."""
        if self._files.exists(self._root):
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._root)

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Create the folder and delete it when the context exits. Fails if it already exists."""
        self.create_temporary()
        try:
            yield self
        finally:
            self._files.delete(self._root, True)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file. An existing one is never overwritten."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child file or folder. Fails if the target already exists."""
        target = self._child(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), target):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")
