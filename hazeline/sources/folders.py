"""File and directory operations via the Hadoop FileSystem API, so that they work on any storage Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a mounted disk rather than a distributed file system or an object store."""
    return _get_filesystem_and_path(spark, path)[0].getUri().getScheme() == "file"


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def depth(spark: SparkSession, path: str) -> int:
    """Count the slash-separated segments in the URI returned by :func:`resolve_uri`."""
    return len(re.findall("[^/]+", resolve_uri(spark, path)))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's sorted entry names, excluding those Spark's readers ignore. Return ``[]`` if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entry_names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in entry_names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory so that all its files become visible at once. ``target`` must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text_line(spark: SparkSession, path: str, text: str) -> None:
    """Write a single line of text to a file."""
    write_bytes(spark, path, f"{text}\n".encode())


def read_text_line(spark: SparkSession, path: str) -> str:
    """Read the line written by :func:`write_text_line`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode().rstrip("\n")
    finally:
        stream.close()


class ManagedFolder:
    """A new, uniquely named directory. The library only deletes directories created through this class."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._spark = spark
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        make_dirs(spark, self.path)

    def move_to(self, target: str) -> None:
        """Move the directory to ``target``, which must not exist."""
        move(self._spark, self.path, target)
        self.path = target
        _, self._location = _get_filesystem_and_path(self._spark, target)

    def is_empty(self) -> bool:
        """Return whether the directory contains nothing that Spark would read."""
        return not names(self._spark, self.path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a hidden staging path under ``parent`` to write output to before moving it into place."""
    folder = ManagedFolder(spark, parent, "_staging")
    try:
        yield f"{folder.path}/output"
    finally:
        folder.remove()
