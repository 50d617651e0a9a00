"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid
import warnings
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# HDFS atomically rejects an existing destination. Other file systems check and then rename, so threads need a lock.
_RENAME_LOCK = threading.Lock()
# URI schemes of file systems with atomic rename. Object stores implement rename as a copy.
_ATOMIC_RENAME = (
    "file",
    "hdfs",
    "viewfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
    "o3fs",
)


class UnsafeCommitWarning(UserWarning):
    """The file system lacks atomic rename, so two processes can commit to the same path and lose one commit."""


class Folder:
    """A directory identified by a local path or a URI such as ``hdfs://...``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = self._new_path(self.path)
        self._system = self._root.getFileSystem(self._settings)

    def holds(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists in this directory."""
        return self._system.exists(self._new_path(self._root, name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._system.globStatus(self._new_path(self._root, pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(
            self._new_path(self._root, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._new_path(self._root, name))) as stream:
            return stream.readAllBytes().decode()

    def publish(self, name: str, text: str) -> bool:
        """Write a small temp file and rename it to ``name`` unless that exists. Return whether it was published."""
        if (scheme := self._system.getUri().getScheme()) not in _ATOMIC_RENAME:
            message = f"{scheme} has no atomic rename: only one process at a time may write under {self.path}"
            warnings.warn(message, UnsafeCommitWarning, stacklevel=2)
        temp_path = self._new_path(self._root, f".draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        no_overwrite_options = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        try:
            with _RENAME_LOCK:
                file_context.rename(
                    temp_path, self._new_path(self._root, name), no_overwrite_options
                )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileAlreadyExistsException"
            ):
                raise
            return False
        return True
