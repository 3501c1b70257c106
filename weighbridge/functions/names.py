"""Helpers for aliasing columns and rendering identifiers and literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def sql_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert each SQL expression in the mapping to a column aliased with its key."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def sql_double(value: float) -> str:
    """Return a full-precision SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"({float(value)!r}D)"


def sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def sql_any(conditions: Iterable[str]) -> str:
    """Combine conditions into a balanced OR tree to limit recursion depth in Spark and Parquet."""
    conditions = list(conditions) or ["false"]
    mid = len(conditions) // 2
    return (
        f"({sql_any(conditions[:mid])} OR {sql_any(conditions[mid:])})"
        if mid
        else f"({conditions[0]})"
    )
