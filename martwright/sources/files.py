"""Hadoop file system operations that Spark's reader and writer do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory at ``address`` on any Hadoop file system. Paths are relative to it."""

    def __init__(self, spark: SparkSession, address: str) -> None:
        self.address = str(address)
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        self._root = self._new_path(self.address)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def full_address(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._new_path(self._root, path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file. The path must exist."""
        return self._files.getFileStatus(self._new_path(self._root, path)).isFile()

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        entries = self._files.listStatus(self._new_path(self._root, path))
        return sorted(
            entry.getName() for entry in self._hadoop.fs.FileUtil.stat2Paths(entries)
        )

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._new_path(self._root, path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, never overwriting an existing one."""
        target_path = self._new_path(self._root, path)
        temp_path = self._new_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )
