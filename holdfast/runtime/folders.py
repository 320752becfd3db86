"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# A glob pattern for an integer.
INTEGER_GLOB = "{-,}[0-9]*"

# Copied files may keep an old modification time, and by default the streaming file source
# ignores files more than a week old.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class Folder:
    """A path wrapper with the file system operations that jobs need beyond table I/O.

    Output is staged under a hidden name and then renamed, so readers never see partial writes.
    This requires an atomic rename, as Structured Streaming checkpoints do. Existing paths are
    never overwritten.
    """

    def __init__(self, spark: SparkSession, path: Location) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def is_plain_local(self) -> bool:
        """Return whether this is a ``file:`` path with no ``fs.file.impl`` configured."""
        fs_impl = self.spark._jsc.hadoopConfiguration().get("fs.file.impl")
        return self.uri().startswith("file:") and not fs_impl

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._qualified().toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._qualified().toUri().getPath()

    def url_path(self) -> str:
        """Return the absolute path, URL-encoded as in Spark's ``_metadata.file_path``."""
        return self._qualified().toUri().getRawPath()

    def names(self, pattern: str) -> list[str]:
        """List the names of the children that match a glob pattern."""
        children = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [child.getPath().getName() for child in children]

    def numbers(self, key: str) -> list[int]:
        """List the partition values of the ``key=<number>`` children in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(f"{key}={INTEGER_GLOB}")
        )

    def read_json(self) -> Any:
        """Read and parse the small JSON file at this path."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Atomically create a small JSON file at this path."""
        with self.drafted() as staging_path:
            stream = self._file_system.create(staging_path._hadoop_path, False)
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()

    def first_json(self, content: Any) -> Any:
        """Write ``content`` as JSON if the file does not exist, then return the stored content."""
        if not self.exists():
            self.write_json(content)
        return self.read_json()

    @contextmanager
    def drafted(self) -> Iterator[Folder]:
        """Yield a hidden sibling staging path and rename it to this path if the block succeeds."""
        parent = Folder(self.spark, self._qualified().getParent().toString())
        with parent.temporary_child("_draft") as staging_path:
            yield staging_path
            staging_path.publish_as(self)

    def publish_as(self, target: Folder) -> None:
        """Commit staged output by renaming it to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(
                f"{target} exists already; is a second job writing to it?"
            )
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self} to {target}")

    def next_child(self, key: str) -> Folder:
        """Return the next ``key=<number>`` child path in sequence, starting at 0."""
        return self / f"{key}={max(self.numbers(key), default=-1) + 1}"

    def set_modified(self, mtime_ms: int) -> None:
        self._file_system.setTimes(self._hadoop_path, mtime_ms, -1)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a unique child path and delete it when the block exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)

    def session_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(child._hadoop_path)
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    def _qualified(self) -> Any:
        return self._file_system.makeQualified(self._hadoop_path)

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


Location = Folder | PathLike[str] | str
