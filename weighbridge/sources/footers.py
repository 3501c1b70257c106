"""Use Parquet footers to validate that every file in a table has the declared columns.

Spark fills a column missing from a file with nulls, which would silently corrupt downstream estimates.

Tasks read the footers with Arrow. If Arrow cannot open the file system, validation falls back to Spark's
reader: each column defaults to a *sentinel* that never occurs in real data, and the table is filtered for
those values. A valid file's footer statistics exclude the sentinels, so none of its rows are read. Either
way, at most one row is collected to the driver, regardless of the number of files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from weighbridge.functions.names import quoted, sql_any
from weighbridge.sources.files import Folder, path_of_uri
from weighbridge.sources.schemas import TableSchema
from weighbridge.validation import require_names

# Values near the limit of each type's range, chosen to avoid common missing-value codes.
_SENTINELS = {
    "int": "-2147483629",
    "bigint": "-9223372036854775783L",
    "float": "-3.39E38F",
    "double": "-1.79E308D",
    "string": "'\U0010ffff\U0010ffff'",
    "date": "DATE '9999-11-23'",
}
# Spark ignores Parquet statistics for these types, so their sentinels are checked as a job reads the rows.
_RUNTIME_SENTINELS = {
    "timestamp": "TIMESTAMP '9999-11-23 01:02:03.456789'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-11-23 01:02:03.456789'",
}


def require_stored_columns(
    spark: SparkSession, folder: Folder, table: TableSchema
) -> None:
    """Raise an error naming the file and column if a declared column is missing. A table with no files passes."""
    name = f"{table.name}.parquet"
    if not folder.has(name):
        return
    if stamp := folder.file_stamp(name):
        require_names(
            _get_file_columns(spark, folder.child(name), stamp),
            table.columns,
            folder.child(name),
        )
    else:
        _check_files(spark, [folder.child(name)], table)


class IncrementalSchemaValidator:
    """Incremental version of :func:`require_stored_columns`: each call validates only new files."""

    def __init__(self, spark: SparkSession, folder: Folder, table: TableSchema):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._checked: set[str] = set()

    def __call__(self) -> None:
        name = f"{self._table.name}.parquet"
        if self._folder.has(name):
            input_files = set(
                self._spark.read.schema(self._table.ddl)
                .parquet(self._folder.child(name))
                .inputFiles()
            )
            if new_files := input_files - self._checked:
                _check_files(
                    self._spark, sorted(map(path_of_uri, new_files)), self._table
                )
            self._checked = input_files


def read_with_schema(
    reader: DataFrameReader | DataStreamReader, path: str, table: TableSchema
) -> DataFrame:
    """Read the declared columns. A job that uses a timestamp column fails when it reads a file missing that column."""
    sentinels = _get_column_sentinels(table, _RUNTIME_SENTINELS)
    if not sentinels:
        return reader.schema(table.ddl).parquet(path)

    def raise_on_sentinel(name: str):
        column = F.col(quoted(name))
        message = F.concat("_metadata.file_path", F.lit(f" lacks column(s) {name}"))
        return F.when(
            column == F.expr(sentinels[name]), F.raise_error(message)
        ).otherwise(column)

    df = reader.schema(_schema_with_defaults(table, sentinels)).parquet(path)
    return df.withColumns({name: raise_on_sentinel(name) for name in sentinels})


def find_files_with_sentinels(
    spark: SparkSession, paths: Sequence[str], table: TableSchema
) -> DataFrame:
    """Return each ``file`` whose first row contains a sentinel, indicating that a column may be missing."""

    def read_first_rows(defaults: Mapping[str, str]) -> DataFrame:
        df = spark.read.schema(_schema_with_defaults(table, defaults)).parquet(*paths)
        return df.filter("_metadata.row_index = 0")

    file_expr = "_metadata.file_path AS file"
    sentinels = _get_column_sentinels(table, _SENTINELS)
    has_sentinel = sql_any(
        f"{quoted(name)} = {sentinel}" for name, sentinel in sentinels.items()
    )
    candidates_df = (
        read_first_rows(sentinels).filter(has_sentinel).selectExpr(file_expr)
    )
    # Types such as boolean have no safe sentinel. Read only those columns, with and without a default, and compare.
    all_sentinels = _SENTINELS | _RUNTIME_SENTINELS
    fallbacks = {
        name: f"CAST('0' AS {dtype})"
        for name, dtype in table.columns.items()
        if dtype not in all_sentinels
    }
    if fallbacks:
        null_checks = [f"isnull({quoted(name)})" for name in fallbacks]
        raw_df, filled_df = (
            read_first_rows(defaults).selectExpr(file_expr, *null_checks)
            for defaults in ({}, fallbacks)
        )
        candidates_df = candidates_df.union(raw_df.subtract(filled_df).select("file"))
    return candidates_df


def _check_files(spark: SparkSession, paths: Sequence[str], table: TableSchema) -> None:
    listing_df = spark.read.format("binaryFile").load(list(paths))
    # Partition columns are stored in the path, not in the file.
    partition_cols = {
        name.lower()
        for name in listing_df.columns[listing_df.columns.index("content") + 1 :]
    }
    table = table.only(*(name for name in table.columns if name not in partition_cols))
    files_df = listing_df.selectExpr("_metadata.file_path AS file").coalesce(
        spark.sparkContext.defaultParallelism
    )
    failure = (
        _find_invalid_files(files_df, list(table.columns))
        .orderBy(F.isnull("absent"), "file")
        .first()
    )
    if failure is None:
        return
    require_names((), failure.absent or (), failure.file)

    candidates_df = find_files_with_sentinels(spark, paths, table)
    while candidate := candidates_df.first():
        require_names(
            spark.read.parquet(path_of_uri(candidate.file)).columns,
            table.columns,
            candidate.file,
        )
        candidates_df = candidates_df.filter(F.col("file") != candidate.file)


def _find_invalid_files(files_df: DataFrame, required_cols: list[str]) -> DataFrame:
    """Return each task's first invalid ``file``. ``absent`` lists its missing columns, or is null if Arrow cannot open it."""

    def get_missing_columns(file: str) -> list[str] | None:
        try:
            filesystem, path = fs.FileSystem.from_uri(file)
            file_cols = {
                name.lower()
                for name in pq.read_schema(path, filesystem=filesystem).names
            }
        except (OSError, pa.ArrowException):
            return None
        return [name for name in required_cols if name not in file_cols]

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in sorted(
            file for batch in batches for file in batch["file"].to_pylist()
        ):
            if (missing_cols := get_missing_columns(file)) != []:
                yield pa.record_batch(
                    {
                        "file": [file],
                        "absent": pa.array([missing_cols], pa.list_(pa.string())),
                    }
                )
                return

    return files_df.mapInArrow(read_footers, "file string, absent array<string>")


def _get_column_sentinels(
    table: TableSchema, sentinels_by_type: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: sentinels_by_type[dtype]
        for name, dtype in table.columns.items()
        if dtype in sentinels_by_type
    }


def _schema_with_defaults(
    table: TableSchema, defaults: Mapping[str, str]
) -> StructType:
    """Build a read schema that fills columns missing from a file with ``defaults``, given as SQL constants."""
    metadata = {name: {"EXISTS_DEFAULT": value} for name, value in defaults.items()}
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata.get(field.name))
            for field in table.schema
        ]
    )


@lru_cache(maxsize=64)
def _get_file_columns(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> tuple[str, ...]:
    """Return the file's column names. ``stamp`` is part of the cache key, so a modified file is read again."""
    return tuple(spark.read.parquet(path).columns)
