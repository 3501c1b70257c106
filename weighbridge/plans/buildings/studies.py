"""Follow-up analyses of the building survey.

Unlike the reports, these filter out buildings with missing or invalid values, use unadjusted
replicate weights, and skip replicates in which an estimate is undefined.

Utilization is the share of the week that a building is in use.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.numeric import EPSILON
from weighbridge.operators.calibration import trim_weights
from weighbridge.operators.cleaning import is_reported
from weighbridge.operators.design import REPLICATE_COLUMNS, WideReplicates
from weighbridge.operators.estimation import (
    ESTIMATE_COLUMNS,
    level_contrasts,
    replicate_errors,
    replicate_means,
    roll_up,
    with_interval,
    without_noise,
)
from weighbridge.operators.imputation import cross_fitted_predictions
from weighbridge.operators.joint_tests import wald_equality_tests
from weighbridge.operators.quantile_summary import approximate_weighted_quantiles
from weighbridge.operators.regression import fit_additive_model, fit_survey_regression
from weighbridge.operators.reshape import explode_rows
from weighbridge.operators.weighted import weighted_mean, weighted_quantiles
from weighbridge.plans.buildings.records import (
    ACTIVITIES,
    BASES,
    CELL_KEYS,
    REPORT_DESIGN,
    WEEK_SHARE_SQL,
    WEIGHTS,
    filter_selected_activities,
    read_buildings,
    read_reported,
    compute_totals_by_basis,
)
from weighbridge.sources.outputs import write_summary
from weighbridge.sources.schemas import BUILDING_REPLICATES

STUDY_DESIGN = WideReplicates(
    weight="finalwt", columns=BUILDING_REPLICATES, missing="skip"
)


def _usable(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    buildings = read_reported(
        spark, data_dir, ["wkhrs", "sqft"], *CELL_KEYS, "wkhrs", "finalwt", *columns
    )
    return filter_selected_activities(buildings).filter(
        "finalwt > 0 AND cendiv IS NOT NULL AND wkhrs IS NOT NULL"
    )


def building_use_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate utilization per cell, division and activity, and overall, by rolling up cell totals."""
    values = {"weight": F.lit(1.0), "amount": F.expr(WEEK_SHARE_SQL)}
    cell_totals = STUDY_DESIGN.totals(
        _usable(spark, data_dir, *WEIGHTS), CELL_KEYS, values
    )
    groupings = {
        "cell": CELL_KEYS,
        "division": ["cendiv"],
        "activity": ["pba"],
        "all": [],
    }
    keys = {
        level: {key: key if key in cols else F.lit(None) for key in CELL_KEYS}
        for level, cols in groupings.items()
    }
    totals_by_level = explode_rows(
        cell_totals, [*REPLICATE_COLUMNS, *values], "level", keys
    )
    means = roll_up(
        totals_by_level,
        ["level", *CELL_KEYS],
        {"estimate": "try_divide(sum(amount), sum(weight))"},
    )
    return with_interval(
        replicate_errors(means, STUDY_DESIGN, ["level", *CELL_KEYS])
    ).select("level", *CELL_KEYS, "n", *ESTIMATE_COLUMNS)


def building_stock_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the building count and total floor area per division, including imputed records."""
    buildings = read_buildings(spark, data_dir, "cendiv", "sqft", *WEIGHTS).filter(
        "finalwt > 0"
    )
    measures = {"buildings": F.lit(1.0), "floor_area": F.expr("coalesce(sqft, 0D)")}
    totals = STUDY_DESIGN.totals(buildings, ["cendiv"], measures).unpivot(
        ["cendiv", *REPLICATE_COLUMNS], list(measures), "measure", "estimate"
    )
    errors = replicate_errors(
        totals, STUDY_DESIGN, ["cendiv", "measure"], noise=EPSILON * F.col("est")
    )
    return with_interval(errors, low=0.0).select(
        "cendiv", "measure", "n", *ESTIMATE_COLUMNS
    )


def building_activity_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise utilization differences between activities within each division.

    There are at most 36 pairs per division. No multiple comparison correction is applied.
    """
    shares = replicate_means(
        _usable(spark, data_dir, *WEIGHTS),
        STUDY_DESIGN,
        F.expr(WEEK_SHARE_SQL),
        CELL_KEYS,
    )
    differences = level_contrasts(
        shares, ["cendiv"], "pba", list(combinations(ACTIVITIES, 2))
    )
    pair_keys = ["cendiv", "pba_a", "pba_b"]
    contrasts = without_noise(
        with_interval(replicate_errors(differences, STUDY_DESIGN, pair_keys))
    )
    return contrasts.select(*pair_keys, *ESTIMATE_COLUMNS).withColumnRenamed(
        "est", "diff"
    )


def building_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each division's activities by utilization, per building and per floor area. Ties share a rank."""
    shares = (
        _usable(spark, data_dir, "sqft")
        .filter("sqft > 0")
        .selectExpr(
            *CELL_KEYS,
            f"{WEEK_SHARE_SQL} AS share",
            "finalwt",
            "sqft * finalwt AS area",
        )
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("n"),
            weighted_mean("share", "finalwt").alias("building_share"),
            weighted_mean("share", "area").alias("area_share"),
        )
    )
    # The collected list stays small: each division has at most one row per selected activity.
    with_peers = shares.selectExpr(
        "*",
        "collect_list((building_share, area_share)) OVER (PARTITION BY cendiv) AS rivals",
    )
    rank_exprs = [
        f"1 + size(filter(rivals, rival -> rival.{basis}_share - {basis}_share > {EPSILON})) AS {basis}_place"
        for basis in BASES
    ]
    return with_peers.selectExpr(*shares.columns, *rank_exprs)


def building_basis_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difference between area-weighted and per-building utilization for each activity.

    Both estimates use the same buildings, so the difference is computed within each replicate.
    """
    buildings = _usable(spark, data_dir, "sqft", *WEIGHTS).filter("sqft > 0")
    shares = compute_totals_by_basis(
        buildings, STUDY_DESIGN, ["pba"], WEEK_SHARE_SQL
    ).selectExpr(
        "*",
        "try_divide(building_amount, building_weight) AS building_share",
        "try_divide(area_amount, area_weight) AS area_share",
        "area_share - building_share AS estimate",
    )
    errors = replicate_errors(
        shares, STUDY_DESIGN, ["pba"], carry=["building_share", "area_share"]
    )
    return (
        without_noise(with_interval(errors))
        .drop("n_unmatched", "n_repl")
        .withColumnRenamed("est", "diff")
    )


def building_division_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Wald test of equal utilization across the nine divisions for each activity and basis.

    ``n`` is the building count. A joint test requires every division in every replicate, so null and
    negative replicate weights are treated as 0 and the small report offset is then added to all of them.
    """
    design = replace(STUDY_DESIGN, negative_as_zero=True, offset=REPORT_DESIGN.offset)
    buildings = _usable(spark, data_dir, "sqft", *WEIGHTS).filter(
        "sqft > 0 AND cendiv BETWEEN 1 AND 9"
    )
    stack_args = ", ".join(
        f"'{basis}', {basis}_amount / {basis}_weight" for basis in BASES
    )
    estimates = compute_totals_by_basis(
        buildings, design, CELL_KEYS, WEEK_SHARE_SQL
    ).selectExpr(
        *CELL_KEYS,
        "replicate",
        "n",
        f"stack({len(BASES)}, {stack_args}) AS (basis, estimate)",
    )
    return wald_equality_tests(estimates, design, ["basis", "pba"], "cendiv")


def building_use_reliability(
    spark: SparkSession, data_dir: str, min_n: int = 20, max_rse: float = 0.5
) -> DataFrame:
    """Flag cells whose utilization estimates meet the sample size and precision thresholds for publication.

    ``rse`` is the relative standard error. ``effective_n`` is the effective sample size: the number
    of equally weighted buildings that would give the same precision (Kish, Survey Sampling, 1965).
    """
    values = {
        "weight": F.lit(1.0),
        "amount": F.expr(WEEK_SHARE_SQL),
        "squared_weight": "finalwt",
    }
    means = STUDY_DESIGN.totals(
        _usable(spark, data_dir, *WEIGHTS), CELL_KEYS, values
    ).selectExpr(
        "*",
        "try_divide(amount, weight) AS estimate",
        "try_divide(weight * weight, squared_weight) AS effective_n",
    )
    return (
        replicate_errors(means, STUDY_DESIGN, CELL_KEYS, carry=["effective_n"])
        .selectExpr(
            *CELL_KEYS,
            "n",
            "effective_n",
            "est",
            "se",
            "try_divide(se, abs(est)) AS rse",
        )
        .withColumn(
            "publishable",
            ((F.col("n") >= min_n) & (F.col("rse") <= max_rse)).eqNullSafe(True),
        )
    )


def building_hours_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact weighted median of weekly hours per activity, with a replicate-based standard error."""
    histogram = STUDY_DESIGN.totals(
        _usable(spark, data_dir, *WEIGHTS), ["pba", "wkhrs"], {"weight": F.lit(1.0)}
    )
    medians = weighted_quantiles(histogram, ["pba", "replicate"], "wkhrs", [0.5])
    estimates = medians.selectExpr("*", "quantiles[0] AS estimate", "0L AS n_unmatched")
    return replicate_errors(estimates, STUDY_DESIGN, ["pba"]).selectExpr(
        "pba", "n", "est AS median_hours", "se"
    )


def building_area_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    percentiles: tuple[int, ...] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Approximate weighted percentiles of reported floor area per activity, to show skew from large buildings.

    Each result is an observed floor area, with a weighted rank error of at most 0.5%.
    """
    buildings = read_reported(spark, data_dir, ["sqft"], "pba", "sqft", "finalwt")
    probs = [percentile / 100 for percentile in percentiles]
    quantiles = approximate_weighted_quantiles(
        buildings, ["pba"], "sqft", "finalwt", probs, rank_error=0.005
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "quantiles")).alias(
        "pct", "sqft_at"
    )
    return quantiles.select("pba", "n", pairs).select("pba", "pct", "n", "sqft_at")


def building_imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of weight lost and the change in mean hours from dropping imputed records, per activity."""
    buildings = (
        read_buildings(spark, data_dir, "pba", "wkhrs", "zwkhrs", "zsqft", *WEIGHTS)
        .filter("finalwt > 0 AND wkhrs IS NOT NULL")
        .withColumn("reported", is_reported(["wkhrs", "sqft"]))
    )
    agg_exprs = {
        "n_reported": "sum(if(reported, n, 0))",
        "dropped_share": "try_divide(sum(if(reported, 0, weight)), sum(weight))",
        "mean_all": "try_divide(sum(hours), sum(weight))",
        "mean_reported": "try_divide(sum(if(reported, hours, 0)), sum(if(reported, weight, 0)))",
    }
    totals = STUDY_DESIGN.totals(
        buildings, ["pba", "reported"], {"weight": F.lit(1.0), "hours": "wkhrs"}
    )
    differences = roll_up(totals, ["pba"], agg_exprs).withColumn(
        "estimate", F.expr("mean_reported - mean_all")
    )
    errors = replicate_errors(differences, STUDY_DESIGN, ["pba"], carry=list(agg_exprs))
    return without_noise(
        errors, ["dropped_share", "mean_all", "mean_reported", "est"]
    ).selectExpr("pba", "n", *agg_exprs, "est AS diff", "se")


def building_weight_trimming(
    spark: SparkSession, data_dir: str, cap_ratio: float = 3.5
) -> DataFrame:
    """Cap weights at ``cap_ratio`` times the division mean, redistributing the excess to preserve division totals."""
    buildings = read_buildings(spark, data_dir, "pubid", "cendiv", "finalwt").filter(
        "finalwt > 0"
    )
    return trim_weights(buildings, "finalwt", ["cendiv"], cap_ratio)


def building_hours_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted mean hours per cell under an additive model of division and activity effects."""
    return fit_additive_model(
        _usable(spark, data_dir), "wkhrs", "finalwt", "cendiv", "pba", ACTIVITIES
    )


def building_hours_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weighted linear regression of weekly hours on log floor area for each activity."""
    buildings = (
        _usable(spark, data_dir, "sqft", *WEIGHTS)
        .filter("sqft > 0")
        .withColumn("log_sqft", F.ln("sqft"))
    )
    return fit_survey_regression(buildings, STUDY_DESIGN, "log_sqft", "wkhrs", ["pba"])


def building_hours_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return weekly hours for every building, imputing unreported values from activity, size, staff and age.

    Writes ``imputation_error``, which compares the model's held-out RMSE with an activity mean baseline.
    """
    buildings = read_buildings(
        spark, data_dir, "pubid", "pba", "sqft", "nwker", "yrcon", "wkhrs", "zwkhrs"
    )
    input_df = buildings.withColumn(
        "hours", F.expr("if(zwkhrs = 0 AND wkhrs BETWEEN 0 AND 168, wkhrs, NULL)")
    )
    # Features are centred and scaled to roughly unit variance. Out-of-range values are treated as null.
    features = {
        "size": F.expr("if(sqft BETWEEN 1 AND 1e9, ln(sqft) - 9, NULL)"),
        "staff": F.expr("if(nwker >= 0, log1p(nwker) - 2, NULL)"),
        "built": F.expr("if(yrcon BETWEEN 1600 AND 2200, (yrcon - 1970) / 30, NULL)"),
    }
    # Round to remove floating-point noise that depends on task completion order.
    clipped = F.expr(
        "nvl2(predicted, rint(least(greatest(predicted, 0D), 168D) * 1e4) / 1e4, NULL)"
    )
    predictions = cross_fitted_predictions(
        input_df, "pubid", "hours", "pba", features
    ).withColumn("predicted", clipped)
    metrics = predictions.selectExpr(
        "count(hours) AS n_reported",
        "sqrt(avg(pow(predicted - hours, 2))) AS model_rmse",
        "sqrt(avg(pow(group_mean - hours, 2))) AS activity_mean_rmse",
    )
    write_summary(metrics, output_dir, "imputation_error")
    return predictions.selectExpr(
        "pubid",
        "hours IS NOT NULL AS reported",
        "predicted",
        "coalesce(hours, predicted) AS filled_hours",
    )
