"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import time
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file. Fails if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically create a file in its own new folder. Return False if another writer published first."""
        folder, _, name = path.rpartition("/")
        staging_folder = f"{folder.rpartition('/')[0]}/_draft-{uuid4().hex}"
        self.write_text(f"{staging_folder}/{name}", text)
        # Renaming onto an existing folder never overwrites its contents, so the first writer wins.
        self._system.rename(self._path(staging_folder), self._path(folder))
        return self.read_text(path) == text

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def modified_at(self, path: str) -> float | None:
        """Return the modification time in epoch seconds, or None if the path does not exist."""
        return (
            self._system.getFileStatus(self._path(path)).getModificationTime() / 1000
            if self.exists(path)
            else None
        )

    def touch(self, path: str) -> None:
        self._system.setTimes(self._path(path), round(time.time() * 1000), -1)

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._system.deleteOnExit(self._path(path))

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller named and wrote in this run."""
        self._system.delete(self._path(folder), True)
        self._system.cancelDeleteOnExit(self._path(folder))
