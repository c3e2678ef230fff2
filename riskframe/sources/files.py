"""File operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop ``Files`` for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def matching(self, pattern: str) -> list[str]:
        """List the files and directories that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._system.create(self._path(path), False).close()

    def remove(self, path: str) -> None:
        """Delete a directory recursively."""
        self._system.delete(self._path(path), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, raising ``OSError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")


def hidden_sibling_path(path: str, prefix: str) -> str:
    """Return a unique sibling of ``path`` with a hidden name that Spark's readers ignore."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f".{prefix}-{name}-{uuid.uuid4().hex}")


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a staging path, then replace ``path`` with that directory.

    Spark's overwrite mode deletes first, so a failed run destroys the previous output. Here that output
    stays until the new one is complete, and is then kept as a hidden ``.replaced-*`` sibling.
    """
    fs = Files(spark, path)
    staging_path = hidden_sibling_path(path, "draft")
    recover_folder(fs, path)
    write_fn(staging_path)
    try:
        if fs.exists(path):
            fs.rename(path, _backup_path(path))
        fs.rename(staging_path, path)
    finally:
        recover_folder(fs, path)


def recover_folder(fs: Files, path: str) -> None:
    """Resolve an unfinished replacement: archive the backup if the new directory is in place, else restore it."""
    if fs.exists(_backup_path(path)):
        fs.rename(
            _backup_path(path),
            hidden_sibling_path(path, "replaced") if fs.exists(path) else path,
        )


def resolve_current_folder(fs: Files, path: str) -> str:
    """Return the directory to read: ``path``, or its backup if an unfinished replacement left ``path`` missing."""
    return (
        _backup_path(path)
        if not fs.exists(path) and fs.exists(_backup_path(path))
        else path
    )


def _backup_path(path: str) -> str:
    return f"{path.rstrip('/')}.outgoing"
