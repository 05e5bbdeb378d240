"""Directory listings, file metadata and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or subdirectory in a directory listing."""

    name: str
    size_bytes: int
    is_folder: bool

    @property
    def is_data(self) -> bool:
        """Whether Spark treats this entry as table data rather than as a hidden or metadata path."""
        return not self.name.startswith(("_", ".")) or "=" in self.name


class Location:
    """A path resolved through the session's Hadoop configuration. Supports creating files but not deleting them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._path_class(self.path)
        self._filesystem = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._hadoop_path = self._path_class(child.path)
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it is interpreted the same way on every node."""
        return self._filesystem.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._hadoop_path)

    def entries(self) -> list[Entry]:
        """List this directory's immediate children, sorted by name. Return an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._filesystem.listStatus(self._hadoop_path)
        children = [
            Entry(status.getPath().getName(), status.getLen(), status.isDirectory())
            for status in statuses
        ]
        return sorted(children, key=lambda entry: entry.name)

    def data_files(self) -> dict[str, int]:
        """Recursively list the data files Spark would read, as a mapping of relative path to size in bytes."""
        sizes = {}
        for entry in self.entries():
            if entry.is_data and entry.is_folder:
                sizes |= {
                    f"{entry.name}/{path}": size
                    for path, size in (self / entry.name).data_files().items()
                }
            elif entry.is_data:
                sizes[entry.name] = entry.size_bytes
        return sizes

    def count_matches(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size_bytes(self) -> int:
        """Return the size of this file, or the total size of this directory's contents."""
        return self._filesystem.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._filesystem.getFileStatus(self._hadoop_path).getModificationTime()

    def read_text(self) -> str:
        stream = self._filesystem.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write UTF-8 text to a new file. Fail if the file already exists."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Write bytes to a new file. Fail if the file already exists."""
        stream = self._filesystem.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._filesystem.mkdirs(target._hadoop_path.getParent())
        if not self._filesystem.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _matches(self, pattern: str) -> Sequence:
        """Return glob matches sorted by name, as a JVM array because fetching a long listing entry by entry is slow."""
        return self._filesystem.globStatus((self / pattern)._hadoop_path) or ()
