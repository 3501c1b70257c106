"""Tree growth rates, percentiles and fitted curves."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.numeric import snap_to_zero
from weighbridge.functions.stats import standard_error
from weighbridge.operators.bootstrap import bootstrap_mean
from weighbridge.operators.growth_curve import fit_growth_curve
from weighbridge.operators.growth_forecast import forecast_final_sizes
from weighbridge.operators.joins import lookup_join, sample_for_skew
from weighbridge.plans.trees.readings import (
    DAYS_PER_YEAR,
    HAS_REQUIRED_FIELDS,
    MM_PER_CM,
    read_series,
    tree_growth_steps,
)
from weighbridge.sources.outputs import create_small_df
from weighbridge.workspace import checkpoint, measure


def _compute_lifetime_rates(readings: DataFrame) -> DataFrame:
    """Compute each tree's mean growth rate from planting to its final age.

    Ranking shuffles the least data, but sends all of a tree's tied readings to one task. Trees that sampling shows
    to be skewed on one age use aggregation instead. The bounded sample keeps that list small enough to broadcast.
    """
    skewed_keys = (
        sample_for_skew(readings, ["tree", "age"], ["reading_id"])
        .groupBy("tree", "age")
        .count()
        .filter("count > 1")
    )
    skewed_trees = F.broadcast(skewed_keys.select("tree"))
    return (
        _compute_rates_by_rank(readings.join(skewed_trees, "tree", "left_anti"))
        .unionByName(
            _compute_rates_by_aggregation(
                readings.join(skewed_trees, "tree", "left_semi")
            )
        )
        .withColumn("cm_per_year", F.col("mm_per_day") * (DAYS_PER_YEAR / MM_PER_CM))
    )


def _compute_rates_by_rank(readings: DataFrame) -> DataFrame:
    """Compute rates in one shuffle. Spark pushes down the rank limit, so tasks send only their latest readings per tree."""
    latest_first_window = Window.partitionBy("tree").orderBy(F.desc("age"))
    latest_readings = readings.withColumn(
        "recency", F.rank().over(latest_first_window)
    ).filter("recency = 1")
    # Average ties over the window to reuse its sort order; a groupBy would also need a hash table.
    rates = latest_readings.select(
        "tree",
        F.expr(
            "if(age = 0, 0D, age) AS final_age"
        ),  # Normalize -0.0 to 0.0, as Spark does for grouping keys.
        F.avg(F.try_divide("circumference", "age"))
        .over(latest_first_window)
        .alias("mm_per_day"),
        F.row_number().over(latest_first_window).alias("tie"),
    )
    return rates.filter("tie = 1").drop("tie")


def _compute_rates_by_aggregation(readings: DataFrame) -> DataFrame:
    """Compute rates in two shuffles over all ages. Ties are combined map-side, so no task gets all of a tree's readings."""
    return (
        readings.groupBy("tree", "age")
        .agg(F.expr("avg(try_divide(circumference, age)) AS rate"))
        .groupBy("tree")
        .agg(F.expr("max(age) AS final_age"), F.expr("max_by(rate, age) AS mm_per_day"))
    )


def tree_lifetime_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's mean growth rate up to its final reading, along with the mean across all trees."""
    rates = checkpoint(
        _compute_lifetime_rates(
            read_series(spark, data_dir).filter(HAS_REQUIRED_FIELDS)
        )
    )
    return rates.withColumn(
        "all_trees_cm_per_year", rates.agg(F.avg("cm_per_year")).scalar()
    )


def tree_growth_bootstrap(
    spark: SparkSession, data_dir: str, resamples: int = 400, seed: int = 0
) -> DataFrame:
    """Estimate mean lifetime growth in cm per year, with a bootstrap standard error from resampling whole trees."""
    rates = _compute_lifetime_rates(
        read_series(spark, data_dir).filter(f"{HAS_REQUIRED_FIELDS} AND age > 0")
    )
    return bootstrap_mean(
        rates, "tree", "cm_per_year", resamples, seed=seed
    ).withColumnRenamed("n", "n_trees")


def tree_growth_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard error, by age, of growth in mm per day since the previous reading."""
    return (
        tree_growth_steps(spark, data_dir)
        .filter("rate IS NOT NULL")
        .groupBy("age")
        .agg(
            F.count("*").alias("n"),
            snap_to_zero(F.avg("rate")).alias("avg_rate"),
            snap_to_zero(standard_error("rate")).alias("se"),
        )
    )


def tree_growth_chart_approx(
    spark: SparkSession, data_dir: str, percents: tuple[int, ...] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Approximate circumference percentiles by year of age, using mergeable sketches with at most 0.1% rank error."""
    percentiles = F.percentile_approx(
        "circumference", [percent / 100 for percent in percents], accuracy=1000
    )
    return (
        read_series(spark, data_dir)
        .dropna(subset=["age", "circumference"])
        .groupBy(F.expr(f"floor(age / {DAYS_PER_YEAR}) AS age_year"))
        .agg(F.count("*").alias("n"), percentiles.alias("at"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percents)), "at")).alias(
                "pct", "circumference_at"
            ),
        )
        .select("age_year", "pct", "n", "circumference_at")
    )


def tree_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one sigmoid growth curve to all trees, weighting each tree equally regardless of its reading count."""
    readings = read_series(spark, data_dir).filter(HAS_REQUIRED_FIELDS)
    counts_by_tree = measure(readings.groupBy("tree").agg(F.count("*").alias("n")))
    weighted_readings = lookup_join(
        readings, counts_by_tree, ["tree"], spread_by=["reading_id"]
    ).withColumn("weight", F.expr("1 / n"))
    curve = fit_growth_curve(weighted_readings, "age", "circumference", "weight")
    schema = "n_trees bigint, n_readings bigint, top double, midpoint double, spread double, rmse double"
    return create_small_df(spark, [(counts_by_tree.n_rows, *astuple(curve))], schema)


def tree_final_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth curve per tree and forecast its final circumference in mm, with a 95% interval."""
    return forecast_final_sizes(
        read_series(spark, data_dir), "tree", "age", "circumference"
    )
