"""Folder listings and JSON sidecar files on any file system that Spark can write to."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, which may not exist yet. Patterns are globs relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._path)

    def move_to(self, parent: Folder, name: str) -> None:
        """Move this folder to ``parent/name``, which must not already exist."""
        parent.create()
        if parent.has(name) or not self._files.rename(
            self._path, self._new_path(parent._path, name)
        ):
            raise OSError(
                f"could not move {self.qualified()} to {parent.qualified()}/{name}"
            )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def data_sizes(self) -> list[int]:
        """Return the size in bytes of each Spark part file in this folder or up to two levels below it."""
        patterns = ("part-*", "[^_.]*/part-*", "[^_.]*/[^_.]*/part-*")
        return [
            status.getLen() for pattern in patterns for status in self._matches(pattern)
        ]

    def count(self, pattern: str) -> int:
        """Count the files and folders that match ``pattern``."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the files and folders that match ``pattern``."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        )

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read the named JSON record, or return None if it does not exist."""
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        self.add_file(name, json.dumps(record).encode())

    def add_file(self, name: str, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file."""
        path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(path) or not self._files.rename(temp_path, path):
            raise FileExistsError(f"{path.toString()} was written by another run")

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._files.globStatus(self._new_path(self._path, pattern)) or []


class ScratchFolder(Folder):
    """A uniquely named temporary folder, and therefore the only kind of folder that the library deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.suffix = uuid4().hex
        super().__init__(spark, f"{prefix}-{self.suffix}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
