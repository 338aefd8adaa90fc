"""Directory listings and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system that contains ``root``. All paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_class(self.root).getFileSystem(hadoop_conf)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def qualified(self) -> str:
        """Return the fully qualified root path, in the format used by Spark's readers and catalog."""
        return self._fs.makeQualified(self._path("")).toString()

    def uri(self, name: str = "") -> str:
        """Return the full URI, including the scheme, for tasks that open files without Spark."""
        return self._fs.makeQualified(self._path(name)).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def make_folder(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def create(self, name: str, text: str = "") -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Atomically create a small file if it doesn't exist. Only one concurrent caller gets ``True``.

        This relies on a rename that never overwrites, as on HDFS. A POSIX rename does
        overwrite, so the local file system uses a hard link instead.
        """
        parent_dir, separator, _ = name.rpartition("/")
        temp_name = f"{parent_dir}{separator}.draft-{uuid.uuid4().hex}"
        self.create(temp_name, text)
        try:
            if self._fs.getUri().getScheme() != "file":
                return not self.exists(name) and self._fs.rename(
                    self._path(temp_name), self._path(name)
                )
            os.link(
                *(
                    self._fs.makeQualified(self._path(path)).toUri().getPath()
                    for path in (temp_name, name)
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self.delete(temp_name)

    def delete(self, name: str) -> None:
        self._fs.delete(self._path(name), True)

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _path(self, name: str):
        return self._path_class(f"{self.root}/{name}" if name else self.root)
