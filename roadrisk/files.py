"""Directory listings and small marker files on any file system accessible to Spark."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from roadrisk.errors import AlreadyPublishedError


@dataclass(frozen=True)
class FileEntry:
    name: str
    is_folder: bool
    modified_at: datetime


class HadoopFileSystem:
    """Metadata operations on the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def entries(self, directory: str) -> list[FileEntry]:
        """List ``directory`` non-recursively. Return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            FileEntry(
                status.getPath().getName(),
                status.isDirectory(),
                datetime.fromtimestamp(
                    status.getModificationTime() / 1000, timezone.utc
                ),
            )
            for status in self._system.listStatus(self._path(directory))
        ]

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise AlreadyPublishedError(f"{target} already exists")
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, failing if the path already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_marker(self, path: str, content: dict[str, Any]) -> None:
        """Atomically create a small JSON file, failing if the path already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_bytes(staging_path, json.dumps(content).encode())
        self.move(staging_path, path)

    def read_marker(self, path: str) -> dict[str, Any]:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def discard_on_exit(self, temp_dir: str) -> None:
        """Mark a temporary directory just created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(temp_dir))

    def discard(self, temp_dir: str) -> None:
        """Delete a temporary directory that this application created and no longer reads."""
        self._system.delete(self._path(temp_dir), True)
