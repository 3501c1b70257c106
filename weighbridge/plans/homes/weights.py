"""Validation, reshaping and raking of the weights for the two survey years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.calibration import rake
from weighbridge.operators.estimation import replicate_errors, roll_up
from weighbridge.operators.joins import lookup_join
from weighbridge.operators.replicates import audit_replicates, widen_replicates
from weighbridge.plans.homes.estimates import AREA, read_waves
from weighbridge.sources.outputs import write_summary
from weighbridge.sources.schemas import HOME_WAVES
from weighbridge.sources.tables import read_table
from weighbridge.workspace import measure

SWEEPS = 25
_CAN_BE_RAKED = "w > 0 AND division IS NOT NULL AND rurality IS NOT NULL"


def replicate_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report homes with invalid replicate weights, and orphaned weights with no matching home."""
    return audit_replicates(*read_waves(spark, data_dir), "survey_year", unit="home")


def home_replicates_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per home with an array of replicate weights, matching the published survey layout."""
    homes, design = read_waves(spark, data_dir)
    return widen_replicates(
        homes.select("id", "survey_year", "w"), design, "survey_year"
    )


def _read_rakeable_homes(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return (
        read_table(spark, data_dir, HOME_WAVES)
        .filter(F.col("survey_year") == year)
        .filter(_CAN_BE_RAKED)
    )


def _compute_raking_targets(
    spark: SparkSession, data_dir: str, year: int
) -> dict[str, DataFrame]:
    homes = _read_rakeable_homes(spark, data_dir, year)
    return {
        margin: homes.groupBy(margin).agg(F.sum("w").alias("target")) for margin in AREA
    }


def home_weight_raking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2009,
    like_year: int = 2015,
    sweeps: int = SWEEPS,
) -> DataFrame:
    """Rake the weights for ``year`` to the division and rurality totals of ``like_year`` for comparability.

    Rurality is adjusted last, so it matches its targets. Writes ``raking_gap`` with the division
    that deviates most from its target.
    """
    homes = _read_rakeable_homes(spark, data_dir, year)
    cells = homes.groupBy(*AREA).agg(F.sum("w").alias("weight"))
    factors = measure(
        rake(
            cells, "weight", _compute_raking_targets(spark, data_dir, like_year), sweeps
        )
    )
    largest_gap = (
        factors.df.filter("division_target IS NOT NULL")
        .groupBy("division")
        .agg(
            F.expr("sum(weight * factor) AS raked"),
            F.expr("max(division_target) AS target"),
        )
        .selectExpr(
            "max(struct(abs(raked - target) AS largest_gap, division, raked, target)) AS worst"
        )
    )
    write_summary(largest_gap.select("worst.*"), output_dir, "raking_gap")
    raked_df = lookup_join(homes, factors, AREA, spread_by=["id"])
    return raked_df.selectExpr("id", *AREA, "w", "w * factor AS raked_w")


def raked_tv_count(
    spark: SparkSession,
    data_dir: str,
    year: int = 2009,
    like_year: int = 2015,
    sweeps: int = SWEEPS,
) -> DataFrame:
    """Estimate the mean TV count by rurality, raking each replicate separately to the ``like_year`` totals.

    Homes with a missing TV count are included in the raking but excluded from the mean.
    """
    homes, design = read_waves(
        spark, data_dir, [year], missing="skip", negative_as_zero=True
    )
    homes = homes.filter(_CAN_BE_RAKED).withColumn("answered", F.isnotnull("tv_n"))
    cells = design.totals(
        homes, [*AREA, "answered"], {"weight": F.lit(1.0), "sets": "tv_n"}
    )
    raked_df = rake(
        cells,
        "weight",
        _compute_raking_targets(spark, data_dir, like_year),
        sweeps,
        by=["replicate"],
    ).filter("answered")
    means = roll_up(
        raked_df,
        ["rurality"],
        {"estimate": "try_divide(sum(factor * sets), sum(factor * weight))"},
    )
    return replicate_errors(means, design, ["rurality"]).select(
        "rurality", "n", "est", "se"
    )
