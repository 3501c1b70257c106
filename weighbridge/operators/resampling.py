"""Spike detection and resampling for irregular time series.

Both operators expect one row per series and time, and support series of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.numeric import EPSILON
from weighbridge.operators.ordered import with_neighbours
from weighbridge.validation import (
    require_group_columns,
    require_numeric,
    require_unreserved,
)


def flag_spikes(
    df: DataFrame, by: Sequence[str], time: str, value: str, factor: float = 5.0
) -> DataFrame:
    """Add ``is_spike``, true if the value exceeds ``factor`` times each neighbour. False for single-point series."""
    require_numeric(df, [time, value])
    neighbour_cols = [f"{value}_before", f"{value}_after"]
    require_unreserved(df.columns, ["is_spike", *neighbour_cols])
    is_spike = F.col(value) - factor * F.greatest(*neighbour_cols) > EPSILON
    flagged = with_neighbours(df, by, [time], value).withColumn(
        "is_spike", is_spike.eqNullSafe(True)
    )
    return flagged.drop(*neighbour_cols)


def resample_to_grid(
    df: DataFrame, by: Sequence[str], time: str, value: str, spacing: float
) -> DataFrame:
    """Resample ``value`` at multiples of ``spacing``, from ``step`` 1 up to the last point of each series.

    Uses linear interpolation, starting from 0 at time 0; times must be positive. Only the first and last
    point in each grid interval affect the result, so each series is reduced to those before the window shuffle.
    """
    require_group_columns(df, by)
    require_numeric(df, [time, value])
    require_unreserved([*by, value], ["step"])
    if spacing <= 0:
        raise ValueError(f"spacing must be positive, not {spacing}")
    point = F.struct(
        F.col(time).cast("double").alias("_time"),
        F.col(value).cast("double").alias("_value"),
    )
    endpoints = F.array_distinct(F.array(F.min(point), F.max(point))).alias("_points")
    knots = (
        df.groupBy(*by, F.ceil(F.col(time) / spacing))
        .agg(endpoints)
        .select(*by, F.inline("_points"))
    )

    window = Window.partitionBy(*by).orderBy("_time")
    segments = knots.withColumns(
        {
            f"{name}_before": F.lag(name, 1, 0.0).over(window)
            for name in ("_time", "_value")
        }
    )
    first_step = F.floor(F.col("_time_before") / spacing) + 1
    last_step = F.floor(F.col("_time") / spacing)
    prev_weight = (F.col("_time") - F.col("step") * spacing) / F.expr(
        "_time - _time_before"
    )
    grid = segments.withColumn(
        "step",
        F.explode(F.when(first_step <= last_step, F.sequence(first_step, last_step))),
    )
    return grid.select(
        *by,
        "step",
        (F.col("_value") - prev_weight * F.expr("_value - _value_before")).alias(value),
    )
