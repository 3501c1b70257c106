"""Read and write delimited text files with a header row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weighbridge.functions.names import quoted
from weighbridge.functions.text import MISSING_TEXT
from weighbridge.validation import require_columns

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": MISSING_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    *,
    sep: str = ",",
    multiline_cells: bool = False,
) -> DataFrame:
    """Read the declared ``columns`` (name to SQL type), matching headers regardless of case or order.

    ``NA``, empty fields and values that cannot be cast become null. All files under ``path``
    must have the same header. With ``multiline_cells``, quoted fields may contain line breaks,
    which are normalized to CRLF to match how spreadsheets store them.
    """
    raw_df = spark.read.options(
        **CSV_OPTIONS, sep=sep, multiLine=multiline_cells, enforceSchema=False
    ).csv(path)
    require_columns(raw_df, columns, path)
    exprs = {name: F.nullif(F.col(quoted(name)), F.lit("")) for name in columns}
    if multiline_cells:
        exprs = {
            name: F.regexp_replace(expr, "\r?\n", "\r\n")
            for name, expr in exprs.items()
        }
    return raw_df.select(
        *(expr.try_cast(columns[name]).alias(name) for name, expr in exprs.items())
    )


def write_delimited(
    df: DataFrame, path: str, *, sep: str = ",", split_by: Sequence[str] = ()
) -> None:
    """Write delimited files with headers to a new directory, partitioned by ``split_by``.

    Nulls are written as ``NA`` and arrays as JSON.
    """
    json_cols = {
        field.name: F.to_json(quoted(field.name))
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
    }
    df.withColumns(json_cols).write.options(**CSV_OPTIONS, sep=sep).partitionBy(
        *split_by
    ).csv(path)
