"""Operations on directories and small marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._as_hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._hadoop_path = self._as_hadoop_path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._hadoop_path).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # A table has a directory per hour, so fetch the paths from the JVM as one string to avoid a Py4J call for each.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._hadoop_path)

    def take_in(self, paths: Iterable[str]) -> None:
        """Move files or directories into this directory, keeping their names."""
        if paths := list(paths):
            self.make_folder()
        for path in paths:
            self._move(path, path.rpartition("/")[2])

    def rename_inside(self, name: str, new_name: str) -> None:
        """Rename a child file or directory. ``new_name`` must not already exist."""
        self._move(f"{self.path}/{name}", new_name)

    def _move(self, path: str, name: str) -> None:
        target = self._as_hadoop_path(f"{self.path}/{name}")
        if self._files.exists(target) or not self._files.rename(
            self._as_hadoop_path(path), target
        ):
            raise OSError(f"Could not move {path} to {self.path}/{name}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        with self.drafted() as temp_location:
            stream = self._files.create(temp_location._hadoop_path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    @contextmanager
    def drafted(self) -> Iterator["Location"]:
        """Yield a hidden temporary sibling path, and rename it to this path when the block succeeds."""
        if self.exists():
            raise FileExistsError(self.path)
        parent = self._hadoop_path.getParent().toString() or "."
        temp_location = Location(self.spark, f"{parent}/_draft-{uuid.uuid4().hex}")
        yield temp_location
        if self.exists() or not self._files.rename(
            temp_location._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"Could not create {self.path}")

    @contextmanager
    def scratch(self) -> Iterator["Location"]:
        """Yield a new temporary subdirectory, which is deleted if the block succeeds and kept if it fails."""
        scratch_dir = self / uuid.uuid4().hex
        scratch_dir.make_folder()
        yield scratch_dir
        # Delete marker files first, so that they never refer to partially deleted data.
        for status in self._files.listStatus(scratch_dir._hadoop_path):
            if status.isFile():
                self._files.delete(status.getPath(), False)
        self._files.delete(scratch_dir._hadoop_path, True)
