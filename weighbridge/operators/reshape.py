"""Reshape between wide and long formats. Rows with nulls are preserved, and output schemas need no data scan."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column, alias_columns, quoted, quoted_list
from weighbridge.validation import require_columns


def get_prefixed_columns(df: DataFrame, prefix: str) -> dict[str, str]:
    """Map each non-empty suffix to its column name, for columns starting with ``prefix`` (case-insensitive)."""
    return {
        name[len(prefix) :]: name
        for name in df.columns
        if name.lower().startswith(prefix.lower()) and len(name) > len(prefix)
    }


def select_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Select the columns whose names contain a match for the regex ``pattern``."""
    return df.select(*(quoted(name) for name in df.columns if re.search(pattern, name)))


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    prefix: str,
    name: str = "name",
    value: str = "value",
    name_type: str = "string",
) -> DataFrame:
    """Unpivot the columns starting with ``prefix``, storing each column's suffix in ``name``."""
    columns = get_prefixed_columns(df, prefix)
    if not columns:
        raise ValueError(f"no column starts with {prefix!r}")
    # Exploding an array compiles to a tight loop, whereas unpivot would plan one projection per column.
    suffixes = F.lit(list(columns)).cast(f"array<{name_type}>")
    return (
        df.selectExpr(
            *map(quoted, ids), f"array({quoted_list(columns.values())}) AS _values"
        )
        .selectExpr(*map(quoted, ids), "posexplode_outer(_values) AS (_place, _value)")
        .select(
            *ids, F.get(suffixes, "_place").alias(name), F.col("_value").alias(value)
        )
    )


def explode_rows(
    df: DataFrame,
    ids: Sequence[str],
    name: str,
    row_specs: Mapping[object, Mapping[str, Column | str]],
) -> DataFrame:
    """Explode each row into one row per ``row_specs`` entry, with that entry's columns and its key in ``name``."""
    structs = [
        F.struct(F.lit(tag).alias(name), *alias_columns(columns))
        for tag, columns in row_specs.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def unpivot_grouped_columns(
    df: DataFrame, ids: Sequence[str], prefix: str, name: str, default_stat: str = "est"
) -> DataFrame:
    """Unpivot columns named ``<prefix><group>[_<statistic>]`` into one row per group and one column per statistic.

    Columns without a statistic suffix map to ``default_stat``. Names are parsed from the
    schema, which avoids a full unpivot followed by a pivot and needs no shuffle.
    """
    sources: dict[tuple[str, str], str] = {}
    for remainder, column in get_prefixed_columns(df, prefix).items():
        group, *suffixes = remainder.split("_")
        cell_key = (group, suffixes[-1] if suffixes else default_stat)
        if sources.setdefault(cell_key, quoted(column)) != quoted(column):
            raise ValueError(f"two columns give {cell_key[1]} of {cell_key[0]}")
    if not sources:
        raise ValueError(f"no column starts with {prefix!r}")
    groups, statistics = (dict.fromkeys(part) for part in zip(*sources))
    null_col = F.lit(None)
    return explode_rows(
        df,
        ids,
        name,
        {g: {s: sources.get((g, s), null_col) for s in statistics} for g in groups},
    )


def to_wide(
    df: DataFrame,
    name: str,
    value: str,
    aliases: Mapping[object, str],
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot ``value`` into one column per level of ``name`` listed in ``aliases``. Missing cells are null.

    ``ids`` defaults to all other columns. Unlisted levels get no column, but their ids still
    appear in the output. Duplicate rows for a cell fail the job rather than being deduplicated.
    """
    require_columns(df, [name, value, *(ids or ())])
    if ids is None:
        ids = [column for column in df.columns if column not in (name, value)]
    level_position = F.array_position(F.lit(list(aliases)), F.col(name))
    agg_exprs = [
        f"if(count_if(_place = {i}) > 1, raise_error('several rows for one cell of a wide table'),"
        f" first({quoted(value)}) FILTER (WHERE _place = {i})) AS {quoted(alias)}"
        for i, alias in enumerate(aliases.values(), start=1)
    ]
    return (
        df.withColumn("_place", level_position)
        .groupBy(*ids)
        .agg(*map(F.expr, agg_exprs))
    )


def pivot_counts(
    df: DataFrame,
    by: Sequence[str],
    column: Column | str,
    aliases: Mapping[object, str],
    other: str | None = None,
) -> DataFrame:
    """Count each group's rows by level of ``column``. If given, ``other`` names a column counting unlisted levels."""
    column = as_column(column)
    counts = [F.count_if(column.eqNullSafe(level)) for level in aliases]
    agg_exprs = [count.alias(alias) for count, alias in zip(counts, aliases.values())]
    if other:
        agg_exprs.append((F.count("*") - sum(counts)).alias(other))
    return df.groupBy(*by).agg(*agg_exprs)


def union_with_source(tables: Mapping[object, DataFrame], name: str) -> DataFrame:
    """Union ``tables`` by column name, storing each table's key in the ``name`` column."""
    tagged = [df.withColumn(name, F.lit(tag)) for tag, df in tables.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
