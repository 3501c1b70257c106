"""Time series metrics that tolerate data skew on any entity or timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.functions.numeric import snap_to_zero
from weighbridge.operators.joins import lookup_join
from weighbridge.operators.ordered import with_previous
from weighbridge.validation import as_name_list, require_columns, require_numeric


def with_z_score(
    df: DataFrame,
    column: str,
    by: str | Sequence[str] | None = None,
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``z_score``, using the mean and sample standard deviation of each group or of the whole table.

    The result is null if the value or a group key is null, or if the group has fewer than two distinct values.
    Moments are aggregated and joined back, avoiding a window that would send a whole group to one task.
    """
    by = as_name_list(by)
    require_columns(df, by)
    require_numeric(df, [column])
    x = quoted(column)
    moments = F.expr(
        f"if(min({x}) < max({x}), struct(avg({x}) AS mean, stddev_samp({x}) AS sd), NULL) AS _moments"
    )
    if by:
        stats = (
            df.dropna(subset=[*by, column])
            .groupBy(*by)
            .agg(moments)
            .filter("_moments IS NOT NULL")
        )
        joined = lookup_join(
            df,
            stats.select(*by, "_moments.*").toDF(*by, "_mean", "_sd"),
            by,
            spread_by=spread_by,
        )
    else:
        joined = df.withColumn("_moments", df.agg(moments).scalar())
        joined = joined.selectExpr("*", "_moments.mean AS _mean", "_moments.sd AS _sd")
    return joined.select(
        *df.columns,
        snap_to_zero(F.expr(f"try_divide({x} - _mean, _sd)")).alias("z_score"),
    )


def filter_group_max(
    df: DataFrame, by: Sequence[str], column: str, *, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the maximum ``column`` value in each group, including all ties."""
    require_columns(df, [*by, column])
    non_null_df = df.dropna(subset=[column])
    group_max = non_null_df.groupBy(*by).agg(F.max(column).alias(column))
    return lookup_join(
        non_null_df, group_max, [*by, column], "inner", spread_by=spread_by
    )


def with_differences(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Add the difference from the group's previous row for each entry in ``columns`` (output name to source column).

    The lag defaults to 0, so the first row of a series keeps its own value. ``order`` must be
    unique within each group.
    """
    require_columns(df, [*by, *order])
    require_numeric(df, list(columns.values()))
    return with_previous(df, by, order, list(columns.values())).selectExpr(
        *map(quoted, df.columns),
        *(
            f"{quoted(source)} - {quoted(source + '_before')} AS {quoted(alias)}"
            for alias, source in columns.items()
        ),
    )
