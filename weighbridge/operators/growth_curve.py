"""Fit a single logistic growth curve, ``top / (1 + exp((midpoint - age) / spread))``, to a table.

Least squares needs only a total weight, a mean and a sum of squared deviations per distinct age.
A bounded, binned summary of that table provides the initial guess. Gauss-Newton iterations over
the full table, one aggregation each, then refine the parameters and compute the exact fit error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_double
from weighbridge.workspace import checkpoint_aggregate

# The summary bins ages on a linear scale, which suits most data, and on a log scale, which keeps
# resolution when there are extreme outliers. Together they cover all doubles in under 100,000 bins.
_LINEAR_BINS = 512
_BINS_PER_LOG_UNIT = 48

_MIN_ASYMPTOTE = 1e-100

# Maps (log top, midpoint, log spread) to the weighted cross products of the curve's three
# partial derivatives and its residual. The last element is the sum of squared errors (SSE).
CrossProducts = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GrowthCurve:
    """A fitted logistic curve. With fewer than three distinct ages, only ``n_readings`` is set."""

    n_readings: int
    top: float | None = None
    midpoint: float | None = None
    spread: float | None = None
    rmse: float | None = None


def fit_growth_curve(
    readings: DataFrame, age: str, size: str, weight: str
) -> GrowthCurve:
    """Fit a logistic curve by weighted least squares. The input columns must not contain nulls."""
    w, y = quoted(weight), quoted(size)
    sum_squares_sql = f"sum({w} * {y} * {y}) - pow(sum({w} * {y}), 2) / sum({w})"
    age_stats = checkpoint_aggregate(
        readings.groupBy(F.col(age).alias("age")).agg(
            F.expr("count(1) AS n"),
            F.expr(f"sum({w}) AS weight"),
            F.expr(f"sum({w} * {y}) / sum({w}) AS mean"),
            F.expr(f"if(min({y}) < max({y}), {sum_squares_sql}, 0D) AS scatter"),
        )
    )
    n_readings, n_ages, min_age, max_age, total_weight, within_sse = (
        age_stats.selectExpr(
            "coalesce(sum(n), 0)",
            "count(1)",
            "min(age)",
            "max(age)",
            "sum(weight)",
            "greatest(sum(scatter), 0D)",
        ).first()
    )
    if n_ages < 3:
        return GrowthCurve(n_readings)

    linear_bin = f"floor({_LINEAR_BINS} * ((age - {sql_double(min_age)}) / {sql_double(max_age - min_age)}))"
    bin_exprs = (
        ["age"]
        if n_ages <= _LINEAR_BINS
        else [linear_bin, f"floor({_BINS_PER_LOG_UNIT} * asinh(age))"]
    )
    bins = age_stats.groupBy(*map(F.expr, bin_exprs)).agg(
        F.expr(
            "array(sum(weight * age) / sum(weight), sum(weight * mean) / sum(weight), sum(weight)) AS point"
        )
    )
    initial_guess = fit_points(*np.array(sorted(row.point for row in bins.collect())).T)
    (log_top, midpoint, log_spread), sse = _run_levenberg_marquardt(
        lambda p: _compute_cross_products(age_stats, p), initial_guess, within_sse, 1e-6
    )
    rmse = np.sqrt((sse + within_sse) / total_weight)
    return GrowthCurve(
        n_readings, *map(float, (np.exp(log_top), midpoint, np.exp(log_spread), rmse))
    )


def fit_points(age: np.ndarray, size: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return the best-fit (log top, midpoint, log spread) for three or more weighted points in ascending age order."""

    def compute_cross_products(parameters: np.ndarray) -> np.ndarray:
        log_top, midpoint, log_spread = parameters
        z = (age - midpoint) / np.exp(log_spread)
        predicted = np.exp(log_top - np.logaddexp(0, -z))
        derivative = predicted * np.exp(-np.logaddexp(0, z))
        columns = np.array(
            [
                predicted,
                -derivative / np.exp(log_spread),
                -derivative * z,
                size - predicted,
            ]
        )
        return (columns * weight) @ columns.T

    initial_guesses = [
        *_grid_initial_guesses(age, size, weight),
        *_step_initial_guesses(age, size, weight),
    ]
    fits = [
        _run_levenberg_marquardt(compute_cross_products, guess, 0.0, 1e-9)
        for guess in initial_guesses
    ]
    return min(fits, key=lambda fit: fit[1])[0]


def _grid_initial_guesses(
    age: np.ndarray, size: np.ndarray, weight: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one initial guess per spread, from steep to nearly flat.

    Each midpoint is chosen by grid search within and far beyond the observed age range.
    """
    fractions = np.linspace(0, 1, 24)
    inner_midpoints = np.union1d(
        np.quantile(age, fractions), age[0] + fractions * (age[-1] - age[0])
    )
    age_range = (age[-1] - age[0]) or 1.0
    outer_offsets = np.array([1.0, 3.0, 8.0, 25.0])
    for spread in np.geomspace(
        max(np.diff(age).min() / 4, age_range * 1e-15), age_range * 1e3, 24
    ):
        midpoints = np.concatenate(
            [
                inner_midpoints,
                age[0] - outer_offsets * spread,
                age[-1] + outer_offsets * spread,
            ]
        )
        sigmoids = 1 / (
            1 + np.exp(np.clip((midpoints[:, None] - age) / spread, -60, 60))
        )
        asymptotes = np.maximum(
            sigmoids @ (weight * size) / (sigmoids**2 @ weight), _MIN_ASYMPTOTE
        )
        best_idx = ((size - asymptotes[:, None] * sigmoids) ** 2 @ weight).argmin()
        yield np.array(
            [np.log(asymptotes[best_idx]), midpoints[best_idx], np.log(spread)]
        )


def _step_initial_guesses(
    age: np.ndarray, size: np.ndarray, weight: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield initial guesses from the best-fitting step functions (0, then constant), which are too steep for the grid."""
    weight_after, total_after = (
        np.append(np.cumsum(x[:0:-1])[::-1], 0) for x in (weight, weight * size)
    )
    asymptotes = np.maximum(
        np.divide(total_after, weight_after, out=2 * size, where=weight_after > 0),
        _MIN_ASYMPTOTE,
    )
    shares = np.clip(size / asymptotes, 0.01, 0.99)
    explained_ss = asymptotes * (
        2 * total_after - asymptotes * weight_after
    ) + weight * shares * asymptotes * (2 * size - shares * asymptotes)
    age_gaps = np.maximum(np.diff(age), 1e-100)
    for i in np.argsort(-explained_ss)[:3]:
        for spread in age_gaps[max(i - 1, 0) : i + 1].min() / np.array([1.0, 12.0]):
            yield np.array(
                [
                    np.log(asymptotes[i]),
                    age[i] + spread * np.log(1 / shares[i] - 1),
                    np.log(spread),
                ]
            )


def _run_levenberg_marquardt(
    compute_cross_products: CrossProducts,
    parameters: np.ndarray,
    fixed_sse: float,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Run Levenberg-Marquardt until the predicted improvement, relative to the total SSE, is within ``tolerance``."""
    current = compute_cross_products(parameters)
    damping = 1e-6
    for _ in range(100):
        normal_matrix = current[:3, :3]
        rhs = current[:3, 3]
        sse = current[3, 3]
        scale = 1 / np.sqrt(np.maximum(np.diag(normal_matrix), 1e-250))
        step = scale * np.linalg.solve(
            normal_matrix * np.outer(scale, scale) + damping * np.eye(3), rhs * scale
        )
        if step @ (2 * rhs - normal_matrix @ step) <= tolerance * (sse + fixed_sse):
            break
        step /= max(1.0, np.abs(step / [2.0, 2 * np.exp(parameters[2]), 1.0]).max())
        trial = compute_cross_products(parameters + step)
        if trial[3, 3] < sse:
            parameters = parameters + step
            current = trial
            damping = max(damping / 10, 1e-12)
            if sse - trial[3, 3] <= tolerance * (sse + fixed_sse) / 100:
                break
        else:
            damping *= 30
    return parameters, current[3, 3]


def _compute_cross_products(age_stats: DataFrame, parameters: np.ndarray) -> np.ndarray:
    top, midpoint, spread = map(
        sql_double, (np.exp(parameters[0]), parameters[1], np.exp(parameters[2]))
    )
    columns = ["curve", f"(-rise / {spread})", "(-rise * z)", "(mean - curve)"]
    sums = (
        age_stats.withColumn("z", F.expr(f"(age - {midpoint}) / {spread}"))
        .selectExpr(
            "*", f"{top} / (1 + exp(-z)) AS curve", "curve / (1 + exp(z)) AS rise"
        )
        .selectExpr(
            *(
                f"sum(weight * {a} * {b})"
                for a, b in combinations_with_replacement(columns, 2)
            )
        )
        .first()
    )
    upper = np.zeros((4, 4))
    upper[np.triu_indices(4)] = sums
    return upper + np.triu(upper, 1).T
