"""Manage directories and small JSON metadata files on any file system Spark writes to."""

from __future__ import annotations

import json
import posixpath
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

# Default retention period for replaced files, so that in-flight reads can finish.
RETENTION = timedelta(days=1)

# Files and directory trees created by this process. Only these may be deleted.
_created_paths: set[str] = set()


def ownership_marker_path(path: str) -> str:
    """Return the path of the sidecar file that marks a table as written by this library."""
    parent, name = posixpath.split(path)
    return posixpath.join(parent, f".{name}.callsift")


class Folder:
    """A directory on a Hadoop-compatible file system; all names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        # Bypass local checksums for metadata: a crash could leave the checksum file out of sync.
        is_local = self._system.getUri().getScheme() == "file"
        self._notes = self._system.getRawFileSystem() if is_local else self._system

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._root, name)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._root)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(name))

    def list(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        ]

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._system.create(self._path(name)).close()
        self.note_made(name)

    def write_note(self, name: str, content: dict[str, Any]) -> None:
        """Write a small JSON metadata file, overwriting any existing one."""
        stream = self._notes.create(self._path(name))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a metadata file written by ``write_note``.

        Returns ``None`` if the file is missing or incomplete, so partial writes are never visible.
        """
        if not self.has(name):
            return None
        stream = self._notes.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Move a file to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.has(target) or not self._system.rename(
            self._path(name), self._path(target)
        ):
            raise OSError(f"cannot move {self._address(name)} to {target}")

    def note_made(self, name: str = ".") -> None:
        """Register a file, or a directory and all its contents, as created by this process."""
        _created_paths.add(self._address(name))

    def was_made_here(self, name: str) -> bool:
        """Return whether this process created the path or one of its ancestors."""
        return self._made_around(name) is not None

    def remove(self, name: str) -> None:
        """Delete a file or directory created by this process."""
        if not self.was_made_here(name):
            raise PermissionError(f"{self._address(name)} was not made by this process")
        self._system.delete(self._path(name), True)
        _created_paths.discard(self._address(name))

    def remove_data_file(self, name: str) -> None:
        """Delete a file with ``remove``, then the directory created for it if no data remains."""
        self.remove(name)
        if not self.has_data(created_dir := self._made_around(name)):
            self.remove(created_dir)
            if self.was_made_here(marker := ownership_marker_path(created_dir)):
                self.remove(marker)

    def has_data(self, name: str) -> bool:
        """Return whether a subdirectory contains a Parquet file at any depth."""
        files = self._system.listFiles(self._path(name), True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return True
        return False

    def _address(self, name: str) -> str:
        return self._system.makeQualified(self._path(name)).toString()

    def _made_around(self, name: str) -> str | None:
        qualified_path = self._address(name)
        while qualified_path and qualified_path not in _created_paths:
            qualified_path = qualified_path.rpartition("/")[0]
        return qualified_path or None
