"""Winter temperatures in the household energy survey."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.functions.text import label
from weighbridge.operators.cleaning import count_nulls, negatives_to_null
from weighbridge.operators.design import WideReplicates
from weighbridge.operators.estimation import (
    ESTIMATE_COLUMNS,
    estimate_mean,
    without_noise,
)
from weighbridge.operators.reshape import explode_rows, to_long
from weighbridge.operators.weighted import weighted_mean, weighted_means
from weighbridge.sources.outputs import Output
from weighbridge.sources.schemas import HOUSEHOLD_REPLICATES, HOUSEHOLDS
from weighbridge.sources.tables import read_table, with_stored_columns
from weighbridge.validation import as_name_list

# Labels of the region and heating codes.
REGIONS = {1: "Northeast", 2: "Midwest", 3: "South", 4: "West"}
HEATING = {0: "No", 1: "Yes"}

TEMPERATURE_COLUMNS = {
    "temp_home": "temphome",
    "temp_gone": "tempgone",
    "temp_night": "tempnite",
}
CORE_TABLE = HOUSEHOLDS.only(
    "doeid", "nweight", "regionc", "heathome", *TEMPERATURE_COLUMNS.values()
)
HOUSEHOLD_DESIGN = WideReplicates(
    weight="nweight", columns=HOUSEHOLD_REPLICATES, missing="skip"
)


def clean_core(households: DataFrame) -> DataFrame:
    """Rename and label the core columns, append any other columns, and replace negative values with null."""
    renamed_df = households.select(
        F.col("doeid").alias("id"),
        F.col("nweight").alias("weight"),
        label("regionc", REGIONS).alias("region"),
        label("heathome", HEATING).alias("heat_home"),
        *(F.col(source).alias(name) for name, source in TEMPERATURE_COLUMNS.items()),
        *(
            quoted(name)
            for name in households.columns
            if name not in CORE_TABLE.columns
        ),
    )
    return negatives_to_null(renamed_df, exclude=["id"])


def household_core_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned core variables for heated homes."""
    return clean_core(read_table(spark, data_dir, CORE_TABLE).filter("heathome = 1"))


def unheated_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per cleaned column for unheated homes, to show why these homes are excluded."""
    return count_nulls(
        clean_core(read_table(spark, data_dir, CORE_TABLE).filter("heathome = 0"))
    )


def winter_temps_by_region(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = tuple(TEMPERATURE_COLUMNS),
    by: str | Sequence[str] | None = "region",
    missing: str = "propagate",
) -> DataFrame:
    """Compute weighted mean temperatures of heated homes by region, by other groups, or overall.

    The full survey is copied to ``households_copy`` on first use and read from there. ``columns``
    and ``by`` accept any column returned by :func:`clean_core`.
    """
    copy_path = Output(spark, output_dir, "households_copy").build_once(
        lambda path: read_table(
            spark, data_dir, with_stored_columns(spark, data_dir, CORE_TABLE)
        ).write.parquet(path)
    )
    survey = spark.read.parquet(copy_path).filter("heathome = 1")
    required_columns = {
        name.lower()
        for name in (*CORE_TABLE.columns, *as_name_list(columns), *as_name_list(by))
    }
    heated_homes = clean_core(
        survey.select(
            *(quoted(name) for name in survey.columns if name in required_columns)
        )
    )
    return weighted_means(heated_homes, columns, "weight", by, missing)


def winter_temps_by_type_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted mean temperatures by type and region in long format, both propagating and skipping nulls."""
    return (
        to_long(
            household_core_clean(spark, data_dir),
            ["region", "weight"],
            "temp_",
            "temp_type",
            "temp",
        )
        .groupBy("temp_type", "region")
        .agg(
            F.count("*").alias("n"),
            F.expr("count(temp, weight) AS n_known"),
            weighted_mean("temp", "weight", "propagate").alias("temp_strict"),
            weighted_mean("temp", "weight", "skip").alias("temp_known"),
        )
    )


def winter_setback_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean away and night temperature setbacks of heated homes by region, with 95% confidence intervals."""
    weight_columns = ("nweight", *HOUSEHOLD_REPLICATES)
    households = read_table(
        spark,
        data_dir,
        HOUSEHOLDS.only(
            "regionc", "heathome", *TEMPERATURE_COLUMNS.values(), *weight_columns
        ),
    )
    setbacks = explode_rows(
        households.filter("heathome = 1 AND nweight > 0 AND temphome >= 0"),
        ["*"],
        "setback",
        {"gone": {"lowered": "tempgone"}, "night": {"lowered": "tempnite"}},
    ).filter("lowered >= 0")
    means = estimate_mean(
        setbacks, HOUSEHOLD_DESIGN, F.expr("temphome - lowered"), ["regionc", "setback"]
    )
    return without_noise(means).select("regionc", "setback", "n", *ESTIMATE_COLUMNS)
