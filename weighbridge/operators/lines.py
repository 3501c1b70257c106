"""Parse CSV files with varying schemas from rows of ``file_name``, ``line_no`` and ``line_text``.

Line 1 of each file is its header. The header is reduced to a few column indices and joined to the
file's lines, so lines are parsed in their own partitions and no file has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import alias_columns
from weighbridge.functions.parsing import (
    parse_csv_field,
    parse_strict_number,
    split_csv_fields,
    unquote,
)
from weighbridge.operators.joins import lookup_join
from weighbridge.session import get_shuffle_partitions, get_max_task_rows

_MALFORMED_REASON_SQL = """
    CASE WHEN n_columns IS NULL THEN 'no_header'
         WHEN line_text = '' THEN 'empty_line'
         WHEN fields IS NULL THEN 'broken_quoting'
         WHEN size(fields) <> n_columns THEN 'wrong_field_count'
    END
"""


def parse_header_names() -> Column:
    """Parse a header line into the array ``names``, or null if the line is malformed."""
    return F.transform(split_csv_fields("line_text"), unquote).alias("names")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``names`` for every file with a parseable header on line 1."""
    return (
        lines.filter("line_no = 1")
        .select("file_name", parse_header_names())
        .filter("names IS NOT NULL")
    )


def matching_column_positions(pattern: str) -> Column:
    """Return the 1-based positions of the header names matching ``pattern``, in ascending order."""
    return F.array_compact(
        F.transform("names", lambda name, i: F.when(name.rlike(pattern), i + 1))
    )


def column_positions(names: Column) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return F.transform(
        names, lambda name: F.array_position("names", name).cast("int") - 1
    )


def split_lines(
    lines: DataFrame, headers: DataFrame, header_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add ``fields`` (still quoted), the ``header_exprs`` columns evaluated on the file's header, and ``reason``.

    ``reason`` describes why a line is malformed and is null for valid lines.
    """
    layouts = headers.select(
        "file_name",
        F.array_size("names").alias("n_columns"),
        *alias_columns(header_exprs),
    )
    return (
        lookup_join(lines, layouts, ["file_name"], spread_by=["line_no"])
        .withColumn("fields", evaluate_once(split_csv_fields("line_text")))
        .withColumn("reason", F.expr(_MALFORMED_REASON_SQL))
    )


def values_at(indices_col: str) -> Column:
    """Parse the ``fields`` at the 0-based indices in ``indices_col``, returning null for missing values."""
    # Use one expression for all indices: one per index makes the generated method too large for the JVM to compile.
    return F.transform(
        indices_col, lambda index: parse_csv_field(F.get("fields", index))
    )


def extract_named_columns(
    lines: DataFrame, headers: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the data lines with ``reason`` and a string column for each header name in ``names``.

    Names are matched exactly, using the first occurrence of a duplicate. A value is null if it is
    empty or ``NA``, or if the file has no such column.
    """
    return (
        split_lines(
            lines.filter("line_no > 1"),
            headers,
            {"places": column_positions(F.lit(list(names)))},
        )
        .withColumn("values", evaluate_once(values_at("places")))
        .select(
            *lines.columns,
            "reason",
            *(F.get("values", i).alias(name) for i, name in enumerate(names)),
        )
    )


def parse_typed_records(
    lines: DataFrame, columns: Mapping[str, str], key: str
) -> DataFrame:
    """Parse numeric ``columns`` (header name to data type) into typed columns with lowercase names.

    Extends :func:`extract_named_columns`: ``reason`` is also set if ``key`` is missing or a value
    fails strict parsing as its numeric type.
    """
    numbers = {
        f"_number_{name}": parse_strict_number(F.col(name), data_type)
        for name, data_type in columns.items()
    }
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.isnull(key), f"missing_{key}"),
        *(
            F.when(F.isnotnull(name) & F.isnull(number), f"unreadable_{name}")
            for name, number in zip(columns, numbers)
        ),
    )
    return (
        extract_named_columns(lines, extract_file_headers(lines), list(columns))
        .withColumns(numbers)
        .select(
            *lines.columns,
            reason.alias("reason"),
            *alias_columns(dict(zip(map(str.lower, columns), numbers))),
        )
    )


def select_matching_fields(lines: DataFrame, pattern: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``kept`` (still-quoted fields of matching columns) for valid lines."""
    headers = (
        extract_file_headers(lines)
        .withColumn("places", matching_column_positions(pattern))
        .filter("size(places) > 0")
    )
    return (
        split_lines(lines, headers, {"places": F.col("places")})
        .filter("reason IS NULL")
        .selectExpr(
            "file_name",
            "line_no",
            "transform(places, place -> fields[place - 1]) AS kept",
        )
    )


def write_per_file(
    lines: DataFrame, path: str, headers: DataFrame | None = None
) -> None:
    """Write ``text``, sorted by ``line_no``, as one text file per ``<path>/file=<name>/part=<k>/`` partition.

    Large files are split into parts so they can be written in parallel. ``headers`` provides the
    ``text`` of the first line for each ``file_name`` and ``part``.
    """
    parts = lines.select("file_name", part_number(lines), "line_no", "text")
    if headers is not None:
        parts = parts.unionByName(headers.withColumn("line_no", F.lit(0)))
    # File names come from the data, so sanitise them and append a hash to avoid collisions.
    dir_sql = "concat(right(regexp_replace(file_name, '[^A-Za-z0-9._-]', '_'), 120), '-', left(md5(file_name), 12))"
    (
        parts.withColumn("file", F.expr(dir_sql))
        .repartition(get_shuffle_partitions(lines.sparkSession), "file", "part")
        .sortWithinPartitions("file", "part", "line_no")
        .select("file", "part", "text")
        .write.partitionBy("file", "part")
        .text(path)
    )


def part_number(lines: DataFrame) -> Column:
    """Return the 0-based ``part`` number that :func:`write_per_file` assigns to each line."""
    # A text line is roughly ten times the size of a typical row.
    return F.expr(
        f"line_no DIV {max(get_max_task_rows(lines.sparkSession) // 10, 3)} AS part"
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown does not copy it into later filters."""
    return F.explode(F.array(expr))
