"""Covariate balance diagnostics across outcome groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.functions.numeric import EPSILON, snap_to_zero
from weighbridge.functions.stats import chi_squared_tail
from weighbridge.functions.text import (
    MISSING_TEXT,
    format_p_value,
    format_percent_count,
)
from weighbridge.operators.contingency import chi_squared_tests
from weighbridge.operators.design import SurveyDesign
from weighbridge.operators.estimation import replicate_errors
from weighbridge.operators.reshape import explode_rows
from weighbridge.validation import require_columns, require_unreserved
from weighbridge.workspace import checkpoint_aggregate

# Maximum number of outcome levels that can be pivoted into the columns of a display table.
MAX_COLUMN_LEVELS = 10_000


def balance_table(
    df: DataFrame,
    variables: Sequence[str],
    outcome: str,
    level_order: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Cross-tabulate each variable against the outcome in a single scan, returning one sorted display table.

    The result has one row per observed ``var`` and ``level``, and one column per outcome level with the
    row ``percent (count)``. ``pval`` holds the chi-squared p-value on each variable's first row.
    ``level_order`` sets the order of a variable's levels; unlisted levels follow alphabetically, nulls last.
    Outcome levels listed in ``level_order`` get a column even if they never occur in the data.
    """
    level_order = level_order or {}
    counts = checkpoint_aggregate(_count_by_level_and_outcome(df, variables, outcome))
    outcome_levels = [
        level
        for (level,) in counts.select("outcome").distinct().take(MAX_COLUMN_LEVELS + 1)
    ]
    if len(outcome_levels) > MAX_COLUMN_LEVELS:
        raise ValueError(
            f"{outcome} has over {MAX_COLUMN_LEVELS} levels; association_table takes any number"
        )
    outcome_levels.sort(key=lambda level: (level is None, level))
    headings = {
        level: MISSING_TEXT if level is None else level
        for level in [*level_order.get(outcome, ()), *outcome_levels]
    }
    require_unreserved(headings.values(), ["var", "level", "pval"])

    def format_cell(level: str | None) -> Column:
        count = F.sum(F.when(F.col("outcome").eqNullSafe(level), F.col("n")))
        return format_percent_count(count, F.sum("n"), F.max("n")).alias(
            headings[level]
        )

    p_values = chi_squared_tests(counts, "level", "outcome", ["var"]).select(
        "var", "p_value"
    )
    sort_keys = [
        _level_sort_index(level_order).asc_nulls_last(),
        F.asc_nulls_last("level"),
    ]
    is_first = F.row_number().over(Window.partitionBy("var").orderBy(*sort_keys)) == 1
    return (
        counts.join(p_values, "var")
        .groupBy("var", "level")
        .agg(*map(format_cell, headings), F.max("p_value").alias("pval"))
        .withColumn("pval", F.when(is_first, format_p_value("pval")).otherwise(""))
        .orderBy(F.array_position(F.lit(list(variables)), F.col("var")), *sort_keys)
    )


def weighted_balance(
    df: DataFrame, design: SurveyDesign, blocks: Mapping[str, Column], outcome: Column
) -> DataFrame:
    """Test whether a 0/1 outcome in a weighted survey differs across each block's levels, in a single scan.

    ``blocks`` maps titles to level expressions; a row with a null level is excluded from that block only.
    Returns ``n``, the level's ``share`` of the block and its mean outcome ``est`` per ``block`` and ``level``,
    plus ``dof``, ``chi2`` and ``p_value`` per block. Pearson's statistic is scaled by the replicate
    variance (Rao and Scott, 1984), and is null if that variance is zero.
    """
    block_columns = {
        title: {"level": level.cast("string")} for title, level in blocks.items()
    }
    stacked = explode_rows(df, ["*"], "block", block_columns).filter(
        "level IS NOT NULL"
    )
    totals = design.totals(
        stacked,
        ["block", "level"],
        {"_weight": F.lit(1.0), "_amount": outcome.cast("double")},
    )
    replicate_window = "OVER (PARTITION BY block, replicate)"
    block_window = "OVER (PARTITION BY block)"
    deviations = totals.selectExpr(
        "*",
        f"try_divide(_weight, sum(_weight) {replicate_window}) AS share",
        "try_divide(_amount, _weight) AS _mean",
        f"try_divide(sum(_amount) {replicate_window}, sum(_weight) {replicate_window}) AS _block_mean",
    ).withColumn("estimate", F.expr("coalesce(share * (_mean - _block_mean), 0D)"))
    level_stats = replicate_errors(
        deviations, design, ["block", "level"], carry=["share", "_mean"], noise=0.0
    ).selectExpr(
        "block",
        "level",
        "n",
        "share",
        "_mean",
        f"int(count(1) {block_window} - 1) AS dof",
        f"sum(try_divide(est * est, share)) {block_window} AS _signal",
        f"sum(try_divide(se * se, share)) {block_window} AS _noise",
    )
    chi2 = F.when(
        F.col("_noise") >= EPSILON**2, F.expr("dof * try_divide(_signal, _noise)")
    )
    test_columns = {
        "chi2": snap_to_zero(chi2),
        "p_value": snap_to_zero(chi_squared_tail(snap_to_zero(chi2), "dof")),
    }
    return (
        level_stats.withColumns(test_columns)
        .withColumnRenamed("_mean", "est")
        .drop("_signal", "_noise")
    )


def standardized_differences(
    df: DataFrame, variables: Sequence[str], outcome: str
) -> DataFrame:
    """Compute each numeric or boolean variable's means by a boolean outcome, and their standardized difference.

    ``std_diff`` is the difference in means divided by the square root of the average group variance
    (Austin, Statistics in Medicine 28, 2009); unlike a p-value, it does not shrink with sample size.
    Nulls are excluded per variable. ``std_diff`` is null if a group is empty or both variances are zero.
    """
    require_columns(df, [*variables, outcome])
    group_filters = {"true": quoted(outcome), "false": f"NOT {quoted(outcome)}"}

    def build_moments_sql(variable: str) -> str:
        agg_exprs = (
            f"{function}(double({quoted(variable)})) FILTER (WHERE {condition}) AS {name}_{group}"
            for name, function in (
                ("n", "count"),
                ("mean", "avg"),
                ("variance", "var_pop"),
            )
            for group, condition in group_filters.items()
        )
        return f"struct({', '.join(agg_exprs)}) AS {quoted(variable)}"

    std_diff = F.expr(
        "try_divide(mean_true - mean_false, sqrt((variance_true + variance_false) / 2))"
    )
    return (
        df.selectExpr(*map(build_moments_sql, variables))
        .unpivot([], None, "var", "moments")
        .select("var", "moments.*")
        .select(
            "var",
            "n_true",
            "n_false",
            "mean_true",
            "mean_false",
            snap_to_zero(std_diff).alias("std_diff"),
        )
    )


def _count_by_level_and_outcome(
    df: DataFrame, variables: Sequence[str], outcome: str
) -> DataFrame:
    require_columns(df, [*variables, outcome])
    level_exprs = [f"string({name}) AS {name}" for name in map(quoted, variables)]
    return (
        df.selectExpr(f"string({quoted(outcome)}) AS _outcome", *level_exprs)
        .unpivot("_outcome", None, "var", "level")
        .groupBy("var", "level", F.col("_outcome").alias("outcome"))
        .agg(F.count("*").alias("n"))
    )


def _level_sort_index(level_order: Mapping[str, Sequence[str]]) -> Column:
    positions = [
        F.when(
            F.col("var") == name,
            F.nullif(F.array_position(F.lit(list(levels)), F.col("level")), F.lit(0)),
        )
        for name, levels in level_order.items()
    ]
    return F.coalesce(*positions, F.lit(None).cast("long"))
