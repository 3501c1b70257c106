"""Counts, unit conversions, z-scores and growth increments for individual trunk readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.series import (
    filter_group_max,
    with_differences,
    with_z_score,
)
from weighbridge.sources.schemas import TREE_READINGS
from weighbridge.sources.tables import read_table

DAYS_PER_YEAR = 365
MM_PER_CM = 10

SERIES_TABLE = TREE_READINGS.only("reading_id", "tree", "age", "circumference")
HAS_REQUIRED_FIELDS = (
    "tree IS NOT NULL AND age IS NOT NULL AND circumference IS NOT NULL"
)


def read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES_TABLE)


def tree_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each tree's total readings and those with a non-null circumference."""
    counts = [F.count("*").alias("n"), F.count("circumference").alias("n_measured")]
    return read_series(spark, data_dir).groupBy("tree").agg(*counts)


def tree_metric_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's age to years and circumference to centimetres."""
    return read_series(spark, data_dir).selectExpr(
        "reading_id",
        "tree",
        f"age / {DAYS_PER_YEAR} AS age_years",
        f"circumference / {MM_PER_CM} AS circumference_cm",
    )


def tree_age_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each reading's age relative to the whole table."""
    return with_z_score(read_series(spark, data_dir).drop("circumference"), "age")


def tree_size_zscores_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each circumference relative to all readings at exactly the same age."""
    return with_z_score(
        read_series(spark, data_dir),
        "circumference",
        by="age",
        spread_by=["reading_id"],
    )


def tree_final_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's readings at its maximum age, including ties."""
    readings = read_series(spark, data_dir).filter("tree IS NOT NULL")
    return filter_group_max(readings, ["tree"], "age", spread_by=["reading_id"])


def tree_growth_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth, elapsed days and growth rate since each tree's previous reading, or since planting for the first."""
    readings = read_series(spark, data_dir).filter(HAS_REQUIRED_FIELDS)
    increments = with_differences(
        readings,
        ["tree"],
        ["age", "reading_id"],
        {"new_growth": "circumference", "elapsed": "age"},
    )
    return increments.drop("circumference").withColumn(
        "rate", F.try_divide("new_growth", "elapsed")
    )
