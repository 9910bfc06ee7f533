"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# A local file system rename overwrites an existing file, so serialise claims within this process.
_claim_lock = threading.Lock()


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._new_path = self._apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def resolve(self) -> str:
        """Return the fully qualified URI. The directory must exist."""
        return self._system.getFileStatus(self._path).getPath().toString()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def rename(self, path: str) -> None:
        """Move the directory to ``path``, which must not already exist."""
        target = self._new_path(path)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise FileExistsError(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._new_path(self._path, pattern))
        if not statuses:
            return []
        # Fetch all paths as one string, since a JVM call per entry is slow for large listings.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        separator = f",{self._system.getUri().getScheme()}:/"
        return sorted(path.rpartition("/")[2] for path in listing.split(separator))

    def claim(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _claim_lock:
            target = self._new_path(self._path, name)
            created = not self._system.exists(target) and self._system.rename(
                temp_path, target
            )
        if not created:
            self._system.delete(temp_path, False)
        return created

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
