"""Routine cleaning of survey records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from weighbridge.functions.names import quoted
from weighbridge.functions.numeric import null_if_negative
from weighbridge.validation import require_columns

FLAG_PREFIX = "z"


def is_reported(variables: Sequence[str], flag_prefix: str = FLAG_PREFIX) -> Column:
    """Return whether the imputation flags of all ``variables`` are 0. A null flag counts as not reported."""
    return F.expr(
        " AND ".join(f"{quoted(flag_prefix + name)} <=> 0" for name in variables)
    )


def drop_imputed(
    df: DataFrame, variables: Sequence[str], flag_prefix: str = FLAG_PREFIX
) -> DataFrame:
    """Keep records where all ``variables`` were reported rather than imputed, and drop their flag columns."""
    flag_columns = [flag_prefix + name for name in variables]
    require_columns(df, flag_columns)
    return df.filter(is_reported(variables, flag_prefix)).drop(*flag_columns)


def negatives_to_null(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Replace negative values with null in all numeric columns except those in ``exclude``, such as ids."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {
            name: null_if_negative(quoted(name))
            for name in numeric_columns
            if name not in exclude
        }
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls in a single scan, returning one row per column with ``col_name``, ``n_rows`` and ``n_missing``."""
    count_exprs = [
        f"count_if({quoted(name)} IS NULL) AS {quoted(name)}" for name in df.columns
    ]
    return (
        df.selectExpr("count(1) AS _rows", *count_exprs)
        .unpivot("_rows", None, "col_name", "n_missing")
        .selectExpr("col_name", "_rows AS n_rows", "n_missing")
    )
