"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A location on a Hadoop-compatible file system. It does not have to exist."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        path = _get_jvm_class(spark, _HADOOP_PATH_CLASS)(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.uri}/{name}")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._fs.globStatus(
            _get_jvm_class(self._spark, _HADOOP_PATH_CLASS)(
                _escape_glob(self.uri) + f"/{pattern}"
            )
        )
        paths = (status.getPath().toString() for status in statuses or [])
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def is_file(self) -> bool:
        """Return whether this location is a file."""
        return self._fs.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f"/_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path.suffix(f"/{name}")
        ):
            raise FileExistsError(f"{self.uri}/{name}")


class TemporaryFolder(Folder):
    """A new folder with a random name that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/followtrail-{uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
