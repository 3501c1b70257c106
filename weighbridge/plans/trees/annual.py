"""Pipeline that computes each tree's annual growth from raw trunk readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.numeric import snap_to_zero
from weighbridge.functions.stats import standard_error
from weighbridge.operators.joins import lookup_join
from weighbridge.operators.resampling import flag_spikes, resample_to_grid
from weighbridge.plans.trees.readings import DAYS_PER_YEAR, MM_PER_CM, read_series
from weighbridge.sources.delimited import write_delimited
from weighbridge.sources.outputs import Output, save
from weighbridge.workspace import store

# Age limit in days (about 5,500 years). No tree is known to have lived this long.
IMPOSSIBLE_AGE = 2_000_000

_INVALID_REASON_SQL = f"""
    CASE WHEN tree IS NULL THEN 'no tree'
         WHEN age IS NULL THEN 'no age'
         WHEN age <= 0 OR age >= {IMPOSSIBLE_AGE} THEN 'impossible age'
         WHEN circumference IS NULL THEN 'no circumference'
         WHEN circumference <= 0 THEN 'impossible circumference'
    END
"""


def tree_annual_growth_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each tree's circumference and annual growth in cm at each whole year of age up to its last reading.

    Readings are averaged by tree and age. A point over five times its neighbours is dropped as a spike,
    most likely a misplaced decimal point. The rest are linearly interpolated, starting from 0 at planting.

    Writes ``tree_annual_growth`` with ``unused_readings`` and their rejection reasons, the ``yearly_series``,
    and ``growth_by_year``: the tree count, mean growth and standard error for each year of age.
    """
    readings = read_series(spark, data_dir).withColumn(
        "reason", F.expr(_INVALID_REASON_SQL)
    )
    valid_readings = readings.filter("reason IS NULL")
    points = store(
        valid_readings.groupBy("tree", "age").agg(F.avg("circumference").alias("mm"))
    )
    points = store(flag_spikes(points, ["tree"], "age", "mm"))
    spikes = points.filter("is_spike").select(
        "tree", "age", F.lit("spike").alias("reason")
    )
    spike_readings = lookup_join(
        valid_readings.drop("reason"),
        spikes,
        ["tree", "age"],
        "inner",
        spread_by=["reading_id"],
    )

    circumference_cm = F.col("mm") / MM_PER_CM
    growth = circumference_cm - F.lag(circumference_cm, 1, 0.0).over(
        Window.partitionBy("tree").orderBy("step")
    )
    resampled_df = resample_to_grid(
        points.filter("NOT is_spike"), ["tree"], "age", "mm", DAYS_PER_YEAR
    ).withColumn("growth", growth)
    metric_columns = [
        snap_to_zero(circumference_cm).alias("circumference_cm"),
        snap_to_zero("growth").alias("growth_cm"),
    ]
    series = resampled_df.select(
        "tree", F.expr("int(step) AS age_year"), *metric_columns
    )

    with Output(spark, output_dir, "tree_annual_growth").new_version() as path:
        readings.filter("reason IS NOT NULL").unionByName(spike_readings).write.parquet(
            f"{path}/unused_readings"
        )
        series = save(series, f"{path}/yearly_series")
        write_delimited(_growth_by_year(series), f"{path}/growth_by_year")
    return series


def _growth_by_year(series: DataFrame) -> DataFrame:
    """Aggregate growth by year of age. The age limit bounds the row count, so the result fits in a single file."""
    agg_exprs = [
        snap_to_zero(F.avg("growth_cm")).alias("mean_growth_cm"),
        snap_to_zero(standard_error("growth_cm")).alias("se"),
    ]
    yearly_stats = series.groupBy("age_year").agg(
        F.count("*").alias("n_trees"), *agg_exprs
    )
    return yearly_stats.repartition(1).sortWithinPartitions("age_year")
