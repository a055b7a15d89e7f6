"""Small-file I/O and folder listings using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Existing files are never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return a subfolder's non-hidden entry names, sorted; empty if it does not exist."""
        folder = self._child(subfolder)
        if not self._fs.exists(folder):
            return []
        statuses = self._fs.listStatus(folder)
        names = (statuses[i].getPath().getName() for i in range(len(statuses)))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file; fail if the target exists."""
        target = self._child(name)
        temp_path = self._hadoop_path(target.getParent(), f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def move_to(self, path: str) -> None:
        """Move the folder within the same file system; fail if the target exists."""
        source = self._hadoop_path(self.path)
        target = self._hadoop_path(path)
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on a folder that the caller has just created."""
        self._fs.delete(self._hadoop_path(self.path), True)
