"""Schema and argument validation that runs before any data is read."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def require_names(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` if a required column name is missing. Matching is case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        suffix = f" and {len(missing) - 10} more" if len(missing) > 10 else ""
        raise ValueError(
            f"{source_name} lacks column(s) {', '.join(missing[:10])}{suffix}"
        )


def require_columns(
    df: DataFrame, required: Iterable[str], source_name: str = "the table"
) -> None:
    require_names(df.columns, required, source_name)


def require_numeric(
    df: DataFrame, required: Sequence[str], source_name: str = "the table"
) -> None:
    require_columns(df, required, source_name)
    numeric = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    non_numeric = [name for name in required if name.lower() not in numeric]
    if non_numeric:
        raise ValueError(
            f"column(s) {', '.join(non_numeric)} of {source_name} must be numeric"
        )


def require_group_columns(df: DataFrame, by: Sequence[str]) -> None:
    if not by:
        raise ValueError(
            "give at least one group column; a constant one stands for the whole table"
        )
    require_columns(df, by)


def require_unreserved(names: Iterable[str], reserved: Iterable[str]) -> None:
    """Raise ``ValueError`` if an input column name is reserved for an operator's output."""
    conflicts = sorted({name.lower() for name in names} & set(reserved))
    if conflicts:
        raise ValueError(
            f"rename column(s) {', '.join(conflicts)}: the result uses those names"
        )


def require_choice(name: str, value: str, choices: Sequence[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def as_name_list(names: str | Iterable[str] | None) -> list[str]:
    """Convert a single name, an iterable of names or ``None`` to a list."""
    return [names] if isinstance(names, str) else list(names or ())
