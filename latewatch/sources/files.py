"""Small JSON records and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_of(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @classmethod
    def temporary(cls, spark: SparkSession, parent: str) -> Folder:
        """Create a uniquely named folder in ``parent``. Only the new folder is deleted on application exit."""
        folder = cls(spark, f"{parent.rstrip('/')}/latewatch-{uuid.uuid4().hex}")
        folder._fs.mkdirs(folder._root)
        folder._fs.deleteOnExit(folder._root)
        return folder

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        folder = self._child(subfolder)
        if not self._fs.exists(folder):
            return []
        names = (
            path.rpartition("/")[2] for path in self._paths(self._fs.listStatus(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return self._paths(self._fs.globStatus(self._child(pattern)))

    def read_record(self, name: str) -> dict:
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_record(self, name: str, record: dict) -> None:
        """Write a JSON record atomically. An existing record is never overwritten."""
        target_path = self._child(name)
        temp_path = self._path_of(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another job has just written {self.path}/{name}")

    def _paths(self, statuses) -> list[str]:
        """Convert file statuses to paths, fetched as one string to avoid a JVM round trip per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}") if name else self._root
