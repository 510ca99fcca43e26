"""Hadoop FileSystem helpers that work on any path Spark can read."""

import posixpath
import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and host Spark would use, for non-Spark readers."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names in a directory, except those Spark hides; empty if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory with one rename. Raise `FileExistsError` if the target exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def unique_path(parent: str, prefix: str) -> str:
    """Return an unused path under ``parent``, named with ``prefix`` and a random suffix."""
    return posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")


class ScratchDirectory:
    """A scratch directory at a `unique_path`. Deletes are confined to it to protect other data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = unique_path(parent, prefix)
        self.name = posixpath.basename(self.path)
        self._system, self._location = _resolve_path(spark, self.path)

    def remove(self, keep: Collection[str] = ()) -> None:
        """Recursively delete the directory or, if ``keep`` is given, the entries not listed."""
        if not keep:
            self._system.delete(self._location, True)
            return
        for status in self._system.listStatus(self._location):
            if status.getPath().getName() not in keep:
                self._system.delete(status.getPath(), True)
