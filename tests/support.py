"""Test helpers for comparing results, running SQL in DuckDB, and writing small input tables."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from weighbridge.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY
from weighbridge.sources.files import Folder
from weighbridge.sources.outputs import Output
from weighbridge.sql_text import get_job_sql

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
LARGE_TABLE_CONF = {
    BROADCAST_BYTES_KEY: "0",
    TASK_ROWS_KEY: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each Parquet table in the directory registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def same(actual, expected) -> bool:
    if isinstance(expected, (list, tuple)) and actual is not None:
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, (float, list))]
    return exact, [
        (value is None, round(value or 0, 7))
        for value in row
        if value is None or isinstance(value, float)
    ]


def assert_rows(df, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, ignoring order and comparing doubles to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not same(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, job, data_dir) -> None:
    expected = connect_duckdb(data_dir).execute(get_job_sql(job))
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def add_parquet_file(data_dir, table, rows) -> None:
    """Add a Parquet file to a table's directory, from an Arrow table or dicts (missing columns become null)."""
    if not isinstance(rows, pa.Table):
        schema = pa.schema(
            {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
        )
        rows = pa.Table.from_pylist(rows, schema)
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_incoming")
    (table_dir / "_incoming").rename(path)


def latest(spark, output_dir, name) -> Path:
    return Path(Output(spark, output_dir, name).latest())


@contextmanager
def _inject_failure(marks_finished: bool):
    original_touch = Folder.touch

    def failing_touch(folder, name):
        if marks_finished:
            original_touch(folder, name)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(Folder, "touch", failing_touch), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def fail_before_commit():
    """Inject and expect a failure after a job writes its next output but before it commits that output."""
    return _inject_failure(marks_finished=False)


def fail_after_commit():
    """Inject and expect a failure just after a job commits its next output, before a stream checkpoints."""
    return _inject_failure(marks_finished=True)


@contextmanager
def parquet_reads():
    """Record the paths passed to DataFrameReader.parquet within the context."""
    paths, original_read = [], DataFrameReader.parquet

    def record_read(reader, *input_paths, **options):
        paths.extend(input_paths)
        return original_read(reader, *input_paths, **options)

    with mock.patch.object(DataFrameReader, "parquet", record_read):
        yield paths


def read_csv_rows(directory) -> list[list[str]]:
    """Return the header followed by the data rows of a directory's CSV files, in filename order."""
    parts = [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in sorted(Path(directory).glob("*.csv"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the total number of rows output by its file scans."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return sum_scan_rows(
                node.plan()
                if node_type.endswith("QueryStageExec")
                else node.executedPlan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
