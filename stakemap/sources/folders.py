"""Folder operations on any file system Spark supports: local disk, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def last_to_first(self, pattern: str) -> Iterator[str]:
        """Yield names matching a glob in descending order, fetching each lazily from the JVM."""
        entries = self._files.globStatus(self._make_path(self._path, pattern)) or []
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def has(self, name: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._make_path(self._path, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at or below the relative path."""
        return self._files.getContentSummary(
            self._make_path(self._path, name)
        ).getLength()

    def touch(self, name: str, content: bytes = b"", replace: bool = False) -> None:
        """Write a small file at the relative path. Fail if it exists, unless ``replace`` is set."""
        with closing(
            self._files.create(self._make_path(self._path, name), replace)
        ) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._make_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder to another relative path, which must not already exist."""
        src = self._make_path(self._path, name)
        dst = self._make_path(self._path, new_name)
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise OSError(f"Cannot rename {src.toString()} to {new_name}")

    def swap_in(self, name: str, new_name: str) -> None:
        """Like ``rename``, but back up an existing target as ``<new_name>.replaced-<time>``."""
        if self.has(new_name):
            now = datetime.now(timezone.utc)
            self.rename(new_name, f"{new_name}.replaced-{now:%Y%m%dT%H%M%S%f}")
        self.rename(name, new_name)

    def disown_checksums(self) -> None:
        """Rename local checksum files so that Hadoop does not report edited files as corrupt."""
        if self._files.getUri().getScheme() == "file":
            raw_fs = self._files.getRawFileSystem()
            for checksum in raw_fs.globStatus(
                self._make_path(self._path, ".part-*.crc")
            ):
                raw_fs.rename(
                    checksum.getPath(), checksum.getPath().suffix(".as-written")
                )


class ScratchFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/stakemap-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self._files.exists(self._path):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
