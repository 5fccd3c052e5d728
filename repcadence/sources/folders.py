"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._path).toString()

    @classmethod
    def _new(cls, spark: SparkSession, prefix: str) -> Folder:
        folder = cls(spark, f"{prefix}-{uuid.uuid4().hex}")
        folder._files.mkdirs(folder._path)
        return folder

    @classmethod
    def until_exit(cls, spark: SparkSession, prefix: str) -> Folder:
        """Create a folder whose path starts with ``prefix`` and delete it on application exit."""
        folder = cls._new(spark, prefix)
        folder._files.deleteOnExit(folder._path)
        return folder

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Create a folder whose path starts with ``prefix`` and delete it on context exit."""
        folder = cls._new(spark, prefix)
        try:
            yield folder
        finally:
            folder._files.delete(folder._path, True)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's files and subfolders (non-recursive)."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._new_path(self._path, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
