"""Weighted descriptive statistics that do not require replicate weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_array, sql_double
from weighbridge.functions.numeric import EPSILON
from weighbridge.operators.design import MISSING_RULES
from weighbridge.operators.ordered import with_running_totals
from weighbridge.validation import (
    as_name_list,
    require_choice,
    require_columns,
    require_numeric,
)


def weighted_mean(
    value_col: str, weight_col: str, missing: str = "propagate"
) -> Column:
    """Return an aggregate expression for the weighted mean, which is null if the weights sum to 0.

    With ``missing="propagate"``, any null value or weight makes the result null. With
    ``missing="skip"``, those rows are excluded from both the numerator and the denominator.
    """
    require_choice("missing", missing, MISSING_RULES)
    x = f"double({quoted(value_col)})"
    w = f"double({quoted(weight_col)})"
    mean_sql = f"try_divide(sum({x} * {w}), sum({w}) FILTER (WHERE {x} IS NOT NULL))"
    return F.expr(
        mean_sql
        if missing == "skip"
        else f"if(count({x} * {w}) = count(1), {mean_sql}, NULL)"
    )


def weighted_means(
    df: DataFrame,
    columns: str | Sequence[str],
    weight_col: str,
    by: str | Sequence[str] | None = None,
    missing: str = "propagate",
) -> DataFrame:
    """Compute the row count ``n`` and the weighted mean of each column, per group or overall.

    Each mean keeps the name of its input column.
    """
    columns, by = as_name_list(columns), as_name_list(by)
    require_columns(df, by)
    require_numeric(df, [*columns, weight_col])
    mean_exprs = [
        weighted_mean(name, weight_col, missing).alias(name) for name in columns
    ]
    return df.groupBy(*by).agg(F.count("*").alias("n"), *mean_exprs)


def weighted_quantiles(
    histogram: DataFrame, by: Sequence[str], value_col: str, probs: Sequence[float]
) -> DataFrame:
    """Compute the count ``n`` and a ``quantiles`` array per group.

    ``histogram`` has one row per group and distinct value, with its count ``n`` and total
    ``weight``. Each quantile is the smallest value whose cumulative weight fraction reaches the
    corresponding probability, without interpolation. Quantiles are null if the weights sum to 0.
    """
    cdf_sql = "try_divide(weight_so_far, weight_in_all)"
    quantiles_sql = sql_array(
        f"min({quoted(value_col)}) FILTER (WHERE {cdf_sql} >= {sql_double(prob - EPSILON)})"
        for prob in probs
    )
    return (
        with_running_totals(
            histogram.select(*by, value_col, "n", "weight"), by, [value_col], ["weight"]
        )
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), F.expr(quantiles_sql).alias("quantiles"))
    )
