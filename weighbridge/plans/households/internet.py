"""Home internet access: the published summary and the equivalent estimates from microdata."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_double
from weighbridge.functions.stats import critical_value
from weighbridge.functions.text import format_decimal, format_p_value
from weighbridge.operators.balance import weighted_balance
from weighbridge.operators.estimation import (
    ESTIMATE_COLUMNS,
    replicate_errors,
    replicate_means,
    roll_up,
    with_interval,
    without_noise,
)
from weighbridge.operators.reshape import unpivot_grouped_columns, explode_rows
from weighbridge.operators.small_area import shrink_to_pooled_mean
from weighbridge.plans.households.temperatures import HEATING, HOUSEHOLD_DESIGN, REGIONS
from weighbridge.sources.outputs import Output, save, write_summary
from weighbridge.sources.schemas import (
    HOUSEHOLD_REPLICATES,
    HOUSEHOLDS,
    INTERNET_SUMMARY,
)
from weighbridge.sources.tables import read_table, with_stored_columns
from weighbridge.workspace import checkpoint_aggregate

BLOCK_TITLES = {"regionc": "Region", "uatyp": "Rurality", "heathome": "Home Heating"}
VALID_LEVELS = {
    "regionc": tuple(REGIONS),
    "uatyp": ("U", "R"),
    "heathome": tuple(HEATING),
}


def internet_summary_reshape(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the summary into urban, rural and difference rows per area, each with its confidence bounds.

    Writes ``internet_plots`` with one plot-ready table of ``levels`` and one of ``differences``.
    """
    long_df = unpivot_grouped_columns(
        read_table(spark, data_dir, INTERNET_SUMMARY), ["division"], "p_int", "rurality"
    )
    plot_df = long_df.withColumn(
        "plot", F.expr("if(rurality = 'diff', 'differences', 'levels')")
    )
    with Output(spark, output_dir, "internet_plots").new_version() as path:
        saved_df = save(plot_df, path, split_by=["plot"])
    return saved_df.drop("plot")


def internet_summary_checks(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-6
) -> DataFrame:
    """Report incomplete, out-of-order or asymmetric intervals and incorrect differences in the published summary."""
    summary = read_table(spark, data_dir, INTERNET_SUMMARY).withColumn(
        "gap", F.expr("p_inturban - p_intrural")
    )
    checks = {
        "incomplete": "int(isnull(est)) + int(isnull(lwr)) + int(isnull(upr)) IN (1, 2)",
        "out_of_order": "lwr > est OR est > upr",
        "asymmetric": f"abs(lwr + upr - 2 * est) > {sql_double(tolerance)}",
        "wrong_difference": f"rurality = 'diff' AND abs(est - gap) > {sql_double(tolerance)}",
    }
    failed_checks = F.array(
        *(
            F.when(F.expr(condition), check_name)
            for check_name, condition in checks.items()
        )
    )
    return (
        unpivot_grouped_columns(summary, ["division", "gap"], "p_int", "rurality")
        .select("division", "rurality", F.explode(failed_checks).alias("problem"))
        .filter("problem IS NOT NULL")
    )


def internet_gap_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate urban and rural internet access by division, computing the gap within each replicate."""
    table = HOUSEHOLDS.only(
        "division", "uatyp", "internet", "nweight", *HOUSEHOLD_REPLICATES
    )
    households = read_table(spark, data_dir, table).filter(
        "division IS NOT NULL AND nweight > 0 AND internet IN (0, 1) AND uatyp IN ('U', 'R')"
    )
    agg_exprs = {
        "n_urban": "sum(if(uatyp = 'U', n, 0))",
        "n_rural": "sum(if(uatyp = 'R', n, 0))",
        "urban": "max(estimate) FILTER (WHERE uatyp = 'U')",
        "rural": "max(estimate) FILTER (WHERE uatyp = 'R')",
    }
    means = replicate_means(
        households, HOUSEHOLD_DESIGN, "internet", ["division", "uatyp"]
    )
    pivoted_df = roll_up(means, ["division"], agg_exprs)
    row_specs = {
        "urban": {"n": "n_urban", "estimate": "urban"},
        "rural": {"n": "n_rural", "estimate": "rural"},
        "diff": {"n": "n", "estimate": F.expr("urban - rural")},
    }
    estimates = explode_rows(
        pivoted_df, ["division", "replicate", "n_unmatched"], "rurality", row_specs
    )
    result_df = replicate_errors(estimates, HOUSEHOLD_DESIGN, ["division", "rurality"])
    return without_noise(with_interval(result_df)).select(
        "division", "rurality", "n", *ESTIMATE_COLUMNS
    )


def internet_gap_small_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each area's urban-rural gap towards the pooled mean, with more shrinkage for wider published intervals.

    Areas with a suppressed gap, or an incomplete or empty interval, get the pooled mean.
    """
    table = INTERNET_SUMMARY.only(
        "division", "p_intdiff", "p_intdiff_lwr", "p_intdiff_upr"
    )
    width = F.col("p_intdiff_upr") - F.col("p_intdiff_lwr")
    variance = F.when(width > 0, (width / (2 * critical_value(0.95))) ** 2)
    metric_columns = ["pooled", "between_var", "own_weight", "est"]
    estimates = shrink_to_pooled_mean(
        read_table(spark, data_dir, table), "p_intdiff", variance
    )
    return without_noise(estimates, metric_columns).select(
        "division", "usable", *metric_columns
    )


def household_weighted_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: Mapping[str, str] = BLOCK_TITLES,
    outcome: str = "internet",
    levels: Mapping[str, Sequence] = VALID_LEVELS,
) -> DataFrame:
    """Build a balance table of internet access by region, rurality and heating, with design-based tests.

    ``rows`` maps row variables to block titles, and ``outcome`` can be any binary (0/1) column.
    Variables in ``levels`` are restricted to the listed values. Writes the formatted table to ``weighted_balance``.
    """
    table = with_stored_columns(spark, data_dir, HOUSEHOLDS).only(
        *rows, outcome, "nweight", *HOUSEHOLD_REPLICATES
    )
    outcome_value = F.col(quoted(outcome)).try_cast("double")
    households = read_table(spark, data_dir, table).filter(
        (F.col("nweight") > 0) & outcome_value.isin(0, 1)
    )

    def nullify_invalid_levels(name: str) -> Column:
        value = F.col(quoted(name))
        return F.when(value.isin(*levels[name]), value) if name in levels else value

    design = replace(HOUSEHOLD_DESIGN, negative_as_zero=True)
    balance = checkpoint_aggregate(
        weighted_balance(
            households,
            design,
            {title: nullify_invalid_levels(name) for name, title in rows.items()},
            outcome_value,
        )
    )
    write_summary(
        _format_balance_table(balance, list(rows.values())),
        output_dir,
        "weighted_balance",
    )
    return balance


def _format_balance_table(balance: DataFrame, titles: list[str]) -> DataFrame:
    """Sort and format the blocks for display, showing the title and p-value on each block's first row."""
    sort_keys = [F.col("level").try_cast("double"), "level"]
    is_first = F.row_number().over(Window.partitionBy("block").orderBy(*sort_keys)) == 1
    sorted_df = balance.withColumn("is_first", is_first).orderBy(
        F.array_position(F.lit(titles), F.col("block")), *sort_keys
    )
    return sorted_df.select(
        F.expr("if(is_first, block, '') AS block"),
        "level",
        F.format_number("n", 0).alias("n"),
        *(
            format_decimal(100 * F.col(name), 1).alias(f"{name}_percent")
            for name in ("share", "est")
        ),
        F.when(F.col("is_first"), format_p_value("p_value"))
        .otherwise("")
        .alias("pval"),
    )
