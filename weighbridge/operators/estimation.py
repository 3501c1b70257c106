"""Design-based estimates with replicate standard errors and normal confidence intervals.

Variance uses Fay's method: the mean squared deviation of the replicate estimates from the
full-sample estimate, divided by ``(1 - fay) ** 2`` (Judkins, Journal of Official Statistics 6, 1990).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from weighbridge.functions.names import as_column, quoted, sql_columns, sql_double
from weighbridge.functions.numeric import (
    EPSILON,
    clip_lower,
    clip_upper,
    snap_to_zero,
    strict_sum,
)
from weighbridge.functions.stats import critical_value
from weighbridge.operators.design import SurveyDesign
from weighbridge.validation import (
    as_name_list,
    require_columns,
    require_numeric,
    require_unreserved,
)

ESTIMATE_COLUMNS = ("est", "se", "lwr", "upr")
COUNT_COLUMNS = ("n", "n_unmatched", "n_repl")


def survey_estimate(
    units: DataFrame,
    design: SurveyDesign,
    variable: str,
    by: str | Sequence[str] | None = None,
    *,
    size: str | None = None,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate one variable per group: a mean for numeric or boolean columns, shares for strings.

    The result has the grouping columns, the variable's level (for shares), ``n``, ``n_unmatched``,
    ``n_repl``, ``est``, ``se``, ``lwr`` and ``upr``. ``size`` multiplies every weight, for
    instance to estimate per square foot instead of per building. If the design uses
    ``missing="skip"``, units with a null value are dropped; otherwise they make a mean null and
    form their own level in shares. Invalid arguments raise ``ValueError`` before any data is read.
    """
    by = as_name_list(by)
    if not isinstance(variable, str):
        raise ValueError("give exactly one variable, by name")
    require_columns(units, [variable, *by])
    require_numeric(units, as_name_list(size))
    if len({name.lower() for name in [variable, *by]}) <= len(by):
        raise ValueError("the variable and the groups must all be different columns")
    design.check(units)

    if design.missing == "skip":
        units = units.dropna(
            subset=[
                quoted(name) for name in (variable, design.weight, *as_name_list(size))
            ]
        )
    value = F.col(quoted(variable))
    data_type = units.select(value).schema[0].dataType
    if isinstance(data_type, (NumericType, BooleanType)):
        return estimate_mean(
            units, design, value.cast("double"), by, size=size, confidence=confidence
        )
    if isinstance(data_type, StringType):
        return estimate_shares(
            units, design, [variable], by, size=size, confidence=confidence
        )
    raise ValueError(
        f"{variable} is of type {data_type.simpleString()}; only numbers, booleans and text are estimated"
    )


def estimate_mean(
    units: DataFrame,
    design: SurveyDesign,
    value: Column | str,
    by: Sequence[str] = (),
    *,
    size: str | None = None,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the weighted mean of ``value`` per group. Returns exactly one row if ``by`` is empty."""
    return with_interval(
        replicate_errors(replicate_means(units, design, value, by, size), design, by),
        confidence,
    )


def estimate_shares(
    units: DataFrame,
    design: SurveyDesign,
    levels: Sequence[str],
    by: Sequence[str] = (),
    *,
    size: str | None = None,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate each ``levels`` combination's share of its group's weight, with intervals clipped to [0, 1]."""
    totals = design.totals(units, [*by, *levels], {"_weight": _size_multiplier(size)})
    shares = totals.withColumn("estimate", share_within("_weight", by))
    return with_interval(
        replicate_errors(shares, design, [*by, *levels]), confidence, low=0.0, high=1.0
    )


def replicate_means(
    units: DataFrame,
    design: SurveyDesign,
    value: Column | str,
    by: Sequence[str],
    size: str | None = None,
) -> DataFrame:
    """Compute the weighted mean per group and replicate as the ``estimate`` column."""
    multiplier = _size_multiplier(size)
    totals = design.totals(
        units, by, {"_weight": multiplier, "_amount": multiplier * as_column(value)}
    )
    return totals.withColumn("estimate", F.try_divide("_amount", "_weight"))


def _size_multiplier(size: str | None) -> Column:
    return F.col(quoted(size)).cast("double") if size else F.lit(1.0)


def roll_up(
    totals: DataFrame, by: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Aggregate replicate totals to coarser groups, computing ``metrics`` (name to SQL aggregate) per replicate."""
    aggregates = {"n": "sum(n)", "n_unmatched": "sum(n_unmatched)", **metrics}
    return totals.groupBy(*map(quoted, by), "replicate").agg(*sql_columns(aggregates))


def share_within(total_col: str, by: Sequence[str]) -> Column:
    """Return each row's share of its group total within the same replicate.

    This runs on replicate totals, so each window partition has one row per level regardless of
    how many records the group has.
    """
    return F.try_divide(
        total_col,
        strict_sum(total_col, Window.partitionBy(*map(quoted, by), "replicate")),
    )


def replicate_errors(
    estimates: DataFrame,
    design: SurveyDesign,
    by: Sequence[str],
    *,
    carry: Sequence[str] = (),
    also: Mapping[str, str] | None = None,
    noise: Column | float = EPSILON,
) -> DataFrame:
    """Aggregate the per-replicate ``estimate`` column into ``est`` and ``se`` per group.

    ``estimate`` can be any statistic of the totals. ``carry`` lists columns to keep from the
    full-sample row, and ``also`` defines additional SQL aggregates. The mean squared deviation is
    computed as the replicates' variance plus their squared bias, which avoids a join back to the
    full-sample estimate without losing precision.
    """
    require_unreserved(by, ["estimate", *ESTIMATE_COLUMNS, *COUNT_COLUMNS])
    replicate_suffix = "(estimate) FILTER (WHERE replicate IS NOT NULL)"
    est = _full_sample_sql("estimate")
    n_non_null = f"count{replicate_suffix}"
    se = f"sqrt(var_pop{replicate_suffix} + pow(avg{replicate_suffix} - {est}, 2)) / {sql_double(1 - design.fay)}"
    n_repl = n_non_null
    if design.missing == "propagate":
        n_repl = "count(replicate)"
        se = f"if({n_non_null} = {n_repl} AND max(n_unmatched) = 0, {se}, NULL)"
    aggregates = {
        "n": f"coalesce({_full_sample_sql('n')}, 0)",
        "n_unmatched": "coalesce(max(n_unmatched), 0)",
        "n_repl": n_repl,
        **{name: _full_sample_sql(name) for name in carry},
        "est": est,
        "se": se,
        **(also or {}),
    }
    return (
        estimates.groupBy(*map(quoted, by))
        .agg(*sql_columns(aggregates))
        .withColumn("se", snap_to_zero("se", noise))
    )


def _full_sample_sql(name: str) -> str:
    return f"max({quoted(name)}) FILTER (WHERE replicate IS NULL)"


def with_interval(
    df: DataFrame,
    confidence: float = 0.95,
    *,
    low: Column | float | None = None,
    high: Column | float | None = None,
) -> DataFrame:
    """Add normal confidence bounds ``lwr`` and ``upr`` for ``est``, clipped to ``low`` and ``high`` if given."""
    margin = f"{sql_double(critical_value(confidence))} * se"
    lwr = F.expr(f"est - {margin}")
    upr = F.expr(f"est + {margin}")
    return df.withColumns(
        {
            "lwr": lwr if low is None else clip_lower(lwr, low),
            "upr": upr if high is None else clip_upper(upr, high),
        }
    )


def without_noise(
    df: DataFrame, columns: Sequence[str] = ("est", "lwr", "upr")
) -> DataFrame:
    """Set near-zero values to 0, removing the floating-point error left by subtracting equal estimates."""
    return df.withColumns({name: snap_to_zero(name) for name in columns})


def level_contrasts(
    estimates: DataFrame, by: Sequence[str], level: str, pairs: Sequence[tuple]
) -> DataFrame:
    """Compute the ``estimate`` of ``<level>_b`` minus that of ``<level>_a`` for each pair and replicate.

    Differencing within a replicate preserves the covariance between levels of the same sample. A
    pair appears only in groups that have both levels. Pass the result to :func:`replicate_errors`.
    """
    levels_a, levels_b = (F.lit(list(side)) for side in zip(*pairs))
    col_a, col_b = f"{level}_a", f"{level}_b"
    return (
        estimates.filter(
            F.col(quoted(level)).isin(sorted({item for pair in pairs for item in pair}))
        )
        .groupBy(*map(quoted, by), "replicate")
        .agg(
            F.expr(
                f"map_from_entries(collect_list(({quoted(level)}, struct(estimate, n, n_unmatched)))) AS _of"
            )
        )
        .select("*", F.inline(F.arrays_zip(levels_a, levels_b)).alias(col_a, col_b))
        .selectExpr(
            *map(quoted, [*by, "replicate", col_a, col_b]),
            f"_of[{quoted(col_a)}] AS _a",
            f"_of[{quoted(col_b)}] AS _b",
        )
        .filter("_a IS NOT NULL AND _b IS NOT NULL")
        .selectExpr(
            "* EXCEPT (_a, _b)",
            "_b.estimate - _a.estimate AS estimate",
            "_a.n + _b.n AS n",
            "_a.n_unmatched + _b.n_unmatched AS n_unmatched",
        )
    )


def period_change(
    estimates: DataFrame,
    by: Sequence[str],
    period: str,
    earlier: object,
    later: object,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute ``diff``, the later ``est`` minus the earlier, for groups present in both periods.

    The two periods are assumed to be independent samples.
    """
    if earlier == later:
        raise ValueError("the two periods must differ")
    period_filters = {
        "a": F.col(quoted(period)) == earlier,
        "b": F.col(quoted(period)) == later,
    }
    aggregates = [
        F.max(F.when(in_period, F.col(name))).alias(f"_{name}_{suffix}")
        for suffix, in_period in period_filters.items()
        for name in ("est", "se")
    ]
    changes = (
        estimates.groupBy(*map(quoted, by))
        .agg(
            (F.bool_or(period_filters["a"]) & F.bool_or(period_filters["b"])).alias(
                "_in_both"
            ),
            *aggregates,
        )
        .filter("_in_both")
        .selectExpr(
            *map(quoted, by), "_est_b - _est_a AS est", "hypot(_se_a, _se_b) AS se"
        )
    )
    return without_noise(with_interval(changes, confidence)).withColumnRenamed(
        "est", "diff"
    )
