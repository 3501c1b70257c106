"""Versioned outputs that are replaced atomically.

Each run writes a new version directory, then commits it with a marker file. Readers use the latest
committed version, so an interrupted run leaves the previous output intact and a rerun needs no
cleanup. No renames are involved, so this also works on object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weighbridge.sources.delimited import write_delimited
from weighbridge.sources.files import Folder
from weighbridge.workspace import resolve_job_folder

FINISHED_MARKER = "_FINISHED"
_VERSION_GLOB = "v" + "[0-9]" * 9 + "-*"


class Output:
    """The versions of one output, stored under ``<output_dir>/<name>``."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.folder = Folder(spark, resolve_job_folder(spark, output_dir, name))
        self._made_here: list[str] = []
        self._number = 0

    def finished(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        return [
            self.folder.child(marker.split("/")[0])
            for marker in self.folder.glob(f"{_VERSION_GLOB}/{FINISHED_MARKER}")
        ]

    def finished_parts(self, name: str) -> list[str]:
        """Return the path of subdirectory ``name`` in each committed version that has one."""
        existing_paths = {
            self.folder.child(subdir)
            for subdir in self.folder.glob(f"{_VERSION_GLOB}/{name}")
        }
        return [
            f"{version}/{name}"
            for version in self.finished()
            if f"{version}/{name}" in existing_paths
        ]

    def latest(self) -> str | None:
        versions = self.finished()
        return versions[-1] if versions else None

    @contextmanager
    def new_version(self, tag: str = "run") -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        self._number = 1 + (
            self._number
            or max(
                (int(name[1:10]) for name in self.folder.glob(_VERSION_GLOB)), default=0
            )
        )
        name = f"v{self._number:09d}-{uuid.uuid4().hex[:8]}-{tag}"
        yield self.folder.child(name)
        self.folder.touch(f"{name}/{FINISHED_MARKER}")
        self._made_here.append(name)

    def build_once(self, write_fn: Callable[[str], None]) -> str:
        """Return the path of the latest committed version, calling ``write_fn`` to create one if none exists."""
        path = self.latest()
        if path is None:
            with self.new_version() as path:
                write_fn(path)
        return path

    def discard_own_versions(self, keep: int, in_use: Container[str]) -> None:
        """Delete the versions written by this instance, except the last ``keep`` and those still in use."""
        for name in self._made_here[:-keep]:
            if name not in in_use:
                self.folder.remove(name)
                self._made_here.remove(name)


def save(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write a new Parquet table partitioned by ``split_by`` and return a DataFrame that reads it back."""
    df.write.partitionBy(*split_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_summary(df: DataFrame, output_dir: str | None, name: str) -> None:
    """Write a human-readable CSV summary that supersedes the previous version."""
    with Output(df.sparkSession, output_dir, name).new_version() as path:
        write_delimited(df, path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
