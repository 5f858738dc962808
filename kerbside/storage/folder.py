"""Lightweight directory and metadata operations using Spark's Hadoop FileSystem API."""

import json
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file paths."""
        return self._files.makeQualified(self._location).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._location)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._location)

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names that start with the glob `prefix`, or all non-hidden names by default."""
        statuses = self._files.globStatus(self._child(f"{prefix or '[^_.]'}*"))
        return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory, computed recursively."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def contents(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, computed recursively."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def move_to(self, path: str) -> None:
        """Rename the directory to a new path on the same file system."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._location, target):
            raise OSError(f"Could not move {self.path} to {path}")

    def draft_name(self) -> str:
        """Generate a hidden temporary name for an uncommitted write."""
        return f"_draft-{uuid4().hex}"

    def publish(self, temp_name: str, name: str) -> None:
        """Commit a write by atomically renaming `temp_name` to `name`."""
        if self.has(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise OSError(
                f"Could not publish {self.path}/{name}; is another run writing here?"
            )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_name = self.draft_name()
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._location, name)


class TemporaryFolder(Folder):
    """A uniquely named directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


class SchemaHistory:
    """Schema versions of a dataset or table, stored as one numbered file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> StructType | None:
        """Return the latest schema, or None if none has been saved."""
        versions = self._folder.names()
        return (
            StructType.fromJson(json.loads(self._folder.read_text(versions[-1])))
            if versions
            else None
        )

    def save(self, schema: StructType) -> None:
        """Save the schema as a new version."""
        self._folder.write_text(
            f"{len(self._folder.names()) + 1:06d}.json", schema.json()
        )
