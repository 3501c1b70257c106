"""File operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def path_of_uri(uri: str) -> str:
    """Convert a ``uri`` reported by Spark to a decoded, glob-escaped path that matches only that file."""
    return escape_glob(unquote(uri))


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(str(path)).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified, URL-encoded URI, in the format Spark uses to report file paths."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toString()
            .replace(":///", ":/")
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self.child(name)))

    def file_stamp(self, name: str) -> tuple[int, int] | None:
        """Return a file's mtime and size, or None for a directory, since object stores do not track directory mtimes."""
        status = self._fs.getFileStatus(self._hadoop_path(self.child(name)))
        return (
            (status.getModificationTime(), status.getLen()) if status.isFile() else None
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        )

    def touch(self, name: str) -> None:
        self._fs.create(self._hadoop_path(self.child(name)), False).close()

    def write_text(self, name: str, text: str) -> None:
        with closing(
            self._fs.create(self._hadoop_path(self.child(name)), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._hadoop_path(self.child(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remove(self, name: str) -> None:
        self._fs.delete(self._hadoop_path(self.child(name)), True)

    def remove_at_exit(self, name: str) -> None:
        self._fs.deleteOnExit(self._hadoop_path(self.child(name)))
