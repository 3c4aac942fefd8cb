"""Read and write small metadata files through Spark's Hadoop file systems."""

import hashlib
import json
import os
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# These object stores have no atomic rename, but an object is only visible once fully written.
OBJECT_STORES = ("s3", "s3a", "gs")


def digest(content: Any) -> str:
    """Return a deterministic hash of JSON content for use as a file name."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()[:32]


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._system = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = "") -> Any:
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def is_file(self) -> bool:
        return self._system.isFile(self._locate())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, for use outside Spark."""
        return self._system.makeQualified(self._locate()).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the URI scheme is not ``file``."""
        qualified_uri = self._system.makeQualified(self._locate()).toUri()
        return qualified_uri.getPath() if qualified_uri.getScheme() == "file" else None

    def create(self) -> None:
        self._system.mkdirs(self._locate())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._locate()):
            return []
        statuses = self._system.listStatus(self._locate())
        return sorted(status.getPath().getName() for status in statuses)

    def signature(self) -> tuple[str, int, int]:
        """Return the full path, total size in bytes and modification time."""
        status = self._system.getFileStatus(self._locate())
        size = self._system.getContentSummary(self._locate()).getLength()
        return status.getPath().toString(), size, status.getModificationTime()

    def remove_on_exit(self) -> None:
        """Mark a directory that this application has just created for deletion on JVM exit."""
        self._system.deleteOnExit(self._locate())

    def remove(self) -> None:
        """Recursively delete a directory created by this application."""
        self._system.delete(self._locate(), True)

    def read_json(self, name: str) -> Any:
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. With concurrent writers, only one succeeds."""
        if not self._create_exclusively(
            self._locate(name), json.dumps(content, indent=1).encode()
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _create_exclusively(self, target_path: Any, content: bytes) -> bool:
        """Write using the file system's atomic put-if-absent. Return False if the target exists."""
        scheme = self._system.getUri().getScheme()
        temp_path = self._locate(f".{uuid.uuid4().hex}.tmp")
        try:
            if scheme in OBJECT_STORES:
                self._write(target_path, content)
                return True
            self._write(temp_path, content)
            if scheme != "file":
                return self._system.rename(temp_path, target_path)
            os.link(*(path.toUri().getPath() for path in (temp_path, target_path)))
            return True
        except (FileExistsError, Py4JJavaError):
            if self._system.exists(target_path):
                return False
            raise
        finally:
            self._system.delete(temp_path, False)

    def _write(self, path: Any, content: bytes) -> None:
        """Write a new file, failing if it already exists.

        S3A needs the conditional-write option to check on upload completion, not just on open.
        """
        builder = self._system.createFile(path).recursive().overwrite(False)
        stream = builder.opt("fs.option.create.conditional.overwrite", "true").build()
        try:
            stream.write(content)
        finally:
            stream.close()
