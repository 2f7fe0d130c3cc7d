"""Manage small control files through the Hadoop FileSystem that Spark uses for a path."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path`` for readers that accept glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Check whether this path exists."""
        return self._system.exists(self._to_path(self.location))

    def has(self, name: str) -> bool:
        """Check whether this directory contains a file or subdirectory called ``name``."""
        return self._system.exists(self._path(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match the glob ``pattern``."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries that match the glob ``pattern``."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def folders_holding(self, marker: str) -> list[str]:
        """Return the sorted names of subdirectories that contain a file called ``marker``."""
        marker_statuses = self._matches(child("*", marker))
        return sorted(
            status.getPath().getParent().getName() for status in marker_statuses
        )

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        if self.has(name):
            raise FileExistsError(child(self.location, name))
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(name)):
            raise OSError(f"could not create {child(self.location, name)}")

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._system.createNewFile(self._path(name))

    def move_to(self, target: Folder) -> None:
        """Rename this directory to ``target``, which must not exist."""
        target_path = self._to_path(target.location)
        self._system.mkdirs(target_path.getParent())
        if target.exists() or not self._system.rename(
            self._to_path(self.location), target_path
        ):
            raise OSError(f"could not move {self.location} to {target.location}")

    def _path(self, name: str) -> JavaObject:
        return self._to_path(child(self.location, name))

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        glob_path = self._to_path(child(escape_glob(self.location), pattern))
        return self._system.globStatus(glob_path) or ()


class TempFolder(Folder):
    """A randomly named directory under ``parent``. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, child(parent, f"{prefix}-{uuid.uuid4().hex}"))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._to_path(self.location), True)
