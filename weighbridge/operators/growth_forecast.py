"""Fit a logistic growth curve per entity and forecast its final size.

Curves are fitted to log sizes with heavy-tailed errors, making them robust to outliers such as a
misplaced decimal point. Each is shrunk towards the population curve, so short series also get a
forecast, with a suitably wide interval.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_double
from weighbridge.functions.stats import critical_value
from weighbridge.operators.growth_curve import fit_points
from weighbridge.session import get_shuffle_partitions
from weighbridge.workspace import checkpoint

# An entity's readings within about 2% in both age and size are binned into one point, weighted by
# count. Outliers thus stay in separate bins, and the number of points is bounded by the value range,
# not the row count: under 500 age bins for ages up to 10,000, times 111 size bins per factor of ten.
_BINS_PER_LOG_UNIT = 48

# Prior standard deviations around the population curve for log top, midpoint (in units of spread)
# and log spread, followed by the relative error of a non-outlier reading.
PRIOR_SD = (0.4, 0.5, 0.25)
READING_SD = 0.03
# Relative error from model misspecification, which does not decrease with more readings.
SHAPE_SD = 0.005


def forecast_final_sizes(
    readings: DataFrame, entity: str, age: str, size: str, confidence: float = 0.95
) -> DataFrame:
    """Forecast ``final_size`` per entity, with ``n_readings``, ``last_age``, ``midpoint`` and ``spread``.

    ``lwr`` and ``upr`` bound the final size, and ``grown_share`` is the fraction of it reached at
    the last age. Readings with a null or a non-positive size are excluded; an entity with no
    valid readings gets null estimates.
    """
    margin = f"exp({sql_double(critical_value(confidence))} * hypot(log_se, {sql_double(SHAPE_SD)}))"
    is_valid = F.col(quoted(age)).isNotNull() & (F.col(quoted(size)) > 0)
    cleaned_readings = readings.filter(F.col(quoted(entity)).isNotNull()).select(
        quoted(entity),
        F.when(is_valid, F.col(quoted(age)).cast("double")).alias("_age"),
        F.when(is_valid, F.ln(quoted(size))).alias("_log_size"),
    )
    bin_exprs = [
        f"floor({_BINS_PER_LOG_UNIT} * asinh(_age)) AS _band",
        f"floor({_BINS_PER_LOG_UNIT} * _log_size) AS _level",
    ]
    aggregates = [
        "count(_age) AS n",
        "max(_age) AS last",
        "avg(_age) AS age",
        "avg(_log_size) AS log_size",
    ]
    points = checkpoint(
        cleaned_readings.groupBy(quoted(entity), *map(F.expr, bin_exprs)).agg(
            *map(F.expr, aggregates)
        )
    )
    series = (
        # Repartition first: collecting lists before the shuffle would save no bytes and add a second sort.
        points.repartition(
            get_shuffle_partitions(readings.sparkSession), quoted(entity)
        )
        .groupBy(quoted(entity))
        .agg(
            F.expr("sum(n) AS n_readings"),
            F.expr("max(last) AS last_age"),
            # Invalid readings form a single zero-weight point, so the list is never empty.
            F.expr(
                "sort_array(collect_list(struct(nvl(age, 0) AS age, nvl(log_size, 0) AS log_size, n))) AS points"
            ),
        )
    )
    placeholder_cols = dict.fromkeys(
        ["final_size", "midpoint", "spread", "log_se"], F.expr("double(NULL)")
    )
    schema = series.drop("points").withColumns(placeholder_cols).schema
    return series.mapInArrow(
        _make_batch_fitter(_fit_population_curve(points)), schema
    ).selectExpr(
        quoted(entity),
        "n_readings",
        "last_age",
        "midpoint",
        "spread",
        "1 / (1 + exp((midpoint - last_age) / spread)) AS grown_share",
        "final_size",
        f"final_size / {margin} AS lwr",
        f"final_size * {margin} AS upr",
    )


def _fit_population_curve(binned_readings: DataFrame) -> np.ndarray:
    """Fit the population curve to the median size in each age bin."""
    point_sql = "array(sum(n * age) / sum(n), exp(percentile(rint(256 * log_size), 0.5, n) / 256), sum(n))"
    age_bins = (
        binned_readings.filter("n > 0")
        .groupBy("_band")
        .agg(F.expr(point_sql).alias("point"))
    )
    points = sorted(row.point for row in age_bins.collect())
    if len(points) < 3:
        # Too few age bins to fit a curve, so assume the entities have reached their final size.
        age, size, _ = points[0] if points else (0.0, 1.0, 0)
        return np.array([np.log(size), age - 25.0, 0.0])
    return fit_points(*np.array(points).T)


def _make_batch_fitter(
    prior_mean: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that fits all series in a batch at once. Executors need only NumPy and Arrow."""
    prior_sd = np.multiply(PRIOR_SD, [1, np.exp(prior_mean[2]), 1])
    # Anneal the noise scale so that an outlier cannot dominate the early iterations.
    noise_schedule = np.concatenate(
        [np.geomspace(1.0, READING_SD, 7), np.full(5, READING_SD)]
    )
    tail_dof = 4

    def fit_series(points: pa.ListArray) -> dict[str, np.ndarray]:
        lengths = points.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        age, log_size, n = (field.to_numpy() for field in points.flatten().flatten())
        scaled_deviation = np.zeros((len(lengths), 3))
        for noise in noise_schedule:
            log_top, midpoint, log_spread = np.repeat(
                (prior_mean + scaled_deviation * prior_sd).T, lengths, axis=1
            )
            spread = np.exp(log_spread)
            z = (age - midpoint) / spread
            log_share = -np.logaddexp(0, -z)
            remaining_share = -np.expm1(log_share)
            residual = log_size - log_top - log_share
            robust_weights = n * (tail_dof + 1) / (tail_dof * noise**2 + residual**2)
            jacobian = (
                np.array(
                    [np.ones_like(z), -remaining_share / spread, -remaining_share * z]
                )
                * prior_sd[:, None]
            )
            weighted_jacobian = jacobian * robust_weights
            normal_matrix = np.add.reduceat(
                weighted_jacobian[:, None] * jacobian, offsets, axis=2
            ).T + np.eye(3)
            rhs = (
                np.add.reduceat(weighted_jacobian * residual, offsets, axis=1).T
                - scaled_deviation
            )
            step = np.linalg.solve(normal_matrix, rhs[:, :, None])[:, :, 0]
            scaled_deviation += step / np.maximum(
                1, np.abs(step).max(axis=1, keepdims=True) / 3
            )
        log_top, midpoint, log_spread = (prior_mean + scaled_deviation * prior_sd).T
        log_se = prior_sd[0] * np.sqrt(np.linalg.inv(normal_matrix)[:, 0, 0])
        return {
            "final_size": np.exp(log_top),
            "midpoint": midpoint,
            "spread": np.exp(log_spread),
            "log_se": log_se,
        }

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = batch.drop_columns("points")
            has_no_readings = batch["n_readings"].to_numpy() == 0
            for name, values in fit_series(batch["points"]).items():
                result = result.append_column(
                    name, pa.array(values, mask=has_no_readings)
                )
            yield result

    return fit_batches
