"""Robust Mahalanobis distances from a minimum covariance determinant (MCD) estimate per stratum.

The estimate is the mean and covariance of the fixed-size subset of points whose covariance has the
smallest determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen 1999),
initialized from the medians: select the points nearest under the current estimate, then refit. A
final reweighting step refits on all points that are not flagged as outliers.

Every step uses all points without sorting or collecting a stratum. Spark aggregates their moments
into narrow distance buckets (shells), and each stratum is refitted from its few hundred shells.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column
from weighbridge.operators.joins import lookup_join
from weighbridge.workspace import SizeEstimate, measure

_ESTIMATE_SCHEMA = (
    "stratum string, n long, center array<double>, covariance array<double>,"
    " whitening array<double>, log_det double, change double"
)
_SHELLS_PER_DOUBLING = 32
_MEDIAN_BINS_PER_UNIT = 8
_INLIER_QUANTILE = 0.975


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty approximation, accurate to a few percent."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def shrink_estimate(
    estimate: str, prior: str, center_midpoint: float, covariance_midpoint: float
) -> Column:
    """Shrink the ``center`` and ``covariance`` of ``estimate`` towards ``prior``, based on its sample size ``n``.

    The estimate's center gets half the weight when ``n`` equals ``center_midpoint``. Its covariance, which
    needs more data to fit, gets half at ``covariance_midpoint``. The weights rise steeply: a small sample
    may consist entirely of outliers, but a large one should not be biased towards other strata.
    """

    def interpolate(field: str, midpoint: float) -> str:
        weight = f"power({estimate}.n, 4) / (power({estimate}.n, 4) + {midpoint**4})"
        return f"zip_with({estimate}.{field}, {prior}.{field}, (a, b) -> b + (a - b) * {weight}) AS {field}"

    return F.expr(
        f"struct({interpolate('center', center_midpoint)}, {interpolate('covariance', covariance_midpoint)})"
    )


def noisy_distance(
    x: Column | str, noise: Column | str, estimate: Column | str
) -> Column:
    """Return the Mahalanobis distance of ``x``, given the per-component measurement variances ``noise``.

    The variances must be positive. The result is null if the estimate's ``center`` and ``covariance`` are null.
    """

    def compute_distances(
        points: pa.Array, variances: pa.Array, centers: pa.Array, covariances: pa.Array
    ) -> pa.Array:
        is_valid = centers.is_valid()
        n_features = len(points[0])
        point, variance, center, covariance = (
            array.filter(is_valid).flatten().to_numpy().reshape(-1, n_features, width)
            for array, width in (
                (points, 1),
                (variances, 1),
                (centers, 1),
                (covariances, n_features),
            )
        )
        sq_dist = (
            (point - center)
            * np.linalg.solve(
                covariance + variance * np.eye(n_features), point - center
            )
        ).sum((1, 2))
        return pc.replace_with_mask(
            pa.nulls(len(points), pa.float64()),
            is_valid,
            pa.array(np.sqrt(sq_dist.clip(0))),
        )

    return F.arrow_udf(compute_distances, "double")(
        x, noise, as_column(estimate)["center"], as_column(estimate)["covariance"]
    )


def _squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of ``x`` from the estimate joined to its row, or null if missing."""
    whitened_components = (
        " + ".join(
            f"whitening[{i * n_features + j}] * (x[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_features)
    )
    return F.expr(
        " + ".join(f"power({component}, 2)" for component in whitened_components)
    )


def fit_mcd(
    points: DataFrame,
    n_features: int,
    support: float = 0.75,
    max_steps: int = 20,
    tolerance: float = 0.05,
) -> SizeEstimate:
    """Fit the vectors ``x`` per ``stratum`` (a string), returning their count ``n``, ``center`` and ``covariance``.

    When selecting the nearest points, the covariance is regularized by adding the identity, which keeps
    it invertible when a feature is mostly constant. Features should therefore be scaled to units of their
    precision. The returned covariance is not regularized. Iteration stops when no log determinant changes
    by more than ``tolerance``. Points tied at the support boundary get fractional weights.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    pairs = combinations_with_replacement(range(n_features), 2)
    moment_exprs = [f"sum(x[{i}])" for i in range(n_features)] + [
        f"sum(x[{i}] * x[{j}])" for i, j in pairs
    ]
    shell = F.floor(_SHELLS_PER_DOUBLING * F.log2(1 + _squared_distance(n_features)))

    def refit(estimates: SizeEstimate, fraction: float, by_rank: bool) -> SizeEstimate:
        return measure(
            lookup_join(points, estimates, ["stratum"], "inner", spread_by=["x"])
            .groupBy("stratum", "log_det", shell.alias("shell"))
            .agg(
                F.expr("count(1) AS n"),
                F.expr(f"array({', '.join(moment_exprs)}) AS sums"),
            )
            .groupBy("stratum")
            .applyInArrow(
                lambda shells: _estimate_from_shells(
                    shells, n_features, fraction, by_rank
                ),
                _ESTIMATE_SCHEMA,
            )
        )

    estimates = measure(
        points.select("stratum", F.posexplode("x").alias("feature", "value"))
        .groupBy(
            "stratum",
            "feature",
            F.rint(F.col("value") * _MEDIAN_BINS_PER_UNIT).alias("bin"),
        )
        .count()
        .groupBy("stratum")
        .applyInArrow(_estimate_from_medians, _ESTIMATE_SCHEMA)
    )
    for _ in range(max_steps):
        estimates = refit(estimates, support, by_rank=True)
        if not estimates.df.filter(F.col("change") > tolerance).count():
            break
    return refit(estimates, _INLIER_QUANTILE, by_rank=False)


def _estimate_from_medians(bins: pa.Table) -> pa.Table:
    feature = bins["feature"].to_numpy()
    count = bins["count"].to_numpy()
    value = bins["bin"].to_numpy() / _MEDIAN_BINS_PER_UNIT

    def weighted_medians(values: np.ndarray) -> np.ndarray:
        masks = (feature == i for i in range(feature.max() + 1))
        return np.array(
            [
                np.quantile(
                    values[mask], 0.5, weights=count[mask], method="inverted_cdf"
                )
                for mask in masks
            ]
        )

    center = weighted_medians(value)
    robust_std = weighted_medians(
        np.abs(value - center[feature])
    ) / NormalDist().inv_cdf(0.75)
    return _build_estimate(
        bins["stratum"],
        count[feature == 0].sum(),
        center,
        np.diag(robust_std**2),
        math.inf,
    )


def _estimate_from_shells(
    shells: pa.Table, n_features: int, fraction: float, by_rank: bool
) -> pa.Table:
    """Fit the nearest ``fraction`` of points if ``by_rank``, otherwise those within that chi-squared quantile."""
    shells = shells.sort_by("shell")
    cutoff = chi_squared_quantile(fraction, n_features)
    n = shells["n"].to_numpy()
    if by_rank:
        weights = np.clip(
            (math.ceil(fraction * n.sum()) - (np.cumsum(n) - n)) / n, 0, 1
        )
    else:
        weights = np.clip(
            _SHELLS_PER_DOUBLING * math.log2(1 + cutoff) - shells["shell"].to_numpy(),
            0,
            1,
        )
    # Truncating a normal sample to its nearest points underestimates the covariance by this factor.
    consistency_factor = fraction / _wilson_hilferty_normal(n_features + 2).cdf(
        (cutoff / (n_features + 2)) ** (1 / 3)
    )
    moments = (
        weights
        @ shells["sums"].combine_chunks().flatten().to_numpy().reshape(len(n), -1)
        / (weights @ n)
    )
    center = moments[:n_features]
    second_moments = np.empty((n_features, n_features))
    upper = np.triu_indices(n_features)
    second_moments[upper] = second_moments.T[upper] = moments[n_features:]
    covariance = consistency_factor * (second_moments - np.outer(center, center))
    return _build_estimate(
        shells["stratum"], n.sum(), center, covariance, shells["log_det"][0].as_py()
    )


def _build_estimate(
    stratum: pa.ChunkedArray,
    n: int,
    center: np.ndarray,
    covariance: np.ndarray,
    prev_log_det: float,
) -> pa.Table:
    cholesky_factor = np.linalg.cholesky(covariance + np.eye(len(center)))
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "stratum": stratum[:1],
            "n": [n],
            "center": [center],
            "covariance": [covariance.ravel()],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "change": [abs(prev_log_det - log_det)],
        }
    )
