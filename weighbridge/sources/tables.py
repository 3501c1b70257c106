"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from weighbridge.sources.delimited import CSV_OPTIONS, read_delimited
from weighbridge.sources.files import Folder, escape_glob
from weighbridge.sources.footers import read_with_schema, require_stored_columns
from weighbridge.sources.schemas import TableSchema


def read_table(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Read ``<name>.parquet`` with the declared schema, falling back to ``<name>.csv``.

    Either may be a single file or a directory. Raises an error if any file is missing a declared column.
    """
    folder = Folder(spark, data_dir)
    name = _resolve_table_filename(folder, table)
    if name.endswith(".csv"):
        return read_delimited(
            spark,
            folder.child(name),
            table.columns,
            multiline_cells=table.multiline_cells,
        )
    require_stored_columns(spark, folder, table)
    return read_with_schema(spark.read, folder.child(name), table)


def with_stored_columns(
    spark: SparkSession, data_dir: str, table: TableSchema
) -> TableSchema:
    """Extend the declared schema with any extra columns in the table's files, using their inferred types."""
    folder = Folder(spark, data_dir)
    path = folder.child(_resolve_table_filename(folder, table))
    if path.endswith(".csv"):
        df = spark.read.options(
            **CSV_OPTIONS, multiLine=table.multiline_cells, inferSchema=True
        ).csv(path)
    else:
        df = spark.read.parquet(path, mergeSchema=True)
    return replace(
        table,
        columns={
            **{name.lower(): data_type for name, data_type in df.dtypes},
            **table.columns,
        },
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files with the declared schema. Other formats are rejected."""
    folder = Folder(spark, data_dir)
    parquet_name = f"{table.name}.parquet"
    resolved_name = next(
        filter(folder.has, (parquet_name, f"{table.name}.csv", table.name)),
        parquet_name,
    )
    if resolved_name != parquet_name:
        raise ValueError(
            f"streams read only Parquet: {data_dir} holds {resolved_name} but no {parquet_name}"
        )
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # Use a glob so the path can be a single file, a directory, or not exist yet.
    return read_with_schema(
        reader, f"{escape_glob(folder.path)}/{{{parquet_name}}}", table
    )


def _resolve_table_filename(folder: Folder, table: TableSchema) -> str:
    parquet_name = f"{table.name}.parquet"
    csv_name = f"{table.name}.csv"
    if name := next(filter(folder.has, (parquet_name, csv_name)), None):
        return name
    raise FileNotFoundError(
        f"{folder.path} holds neither {parquet_name} nor {csv_name}"
    )
