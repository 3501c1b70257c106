"""Small-area estimation by precision-weighted shrinkage towards the pooled mean (Fay and Herriot, 1979)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column, sql_double
from weighbridge.validation import require_unreserved
from weighbridge.workspace import checkpoint

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-13
# Keeps the squared inverse-variance weights from overflowing a double.
_MIN_VARIANCE = 1e-120


def shrink_to_pooled_mean(
    areas: DataFrame, estimate: Column | str, variance: Column | str
) -> DataFrame:
    """Add ``usable``, ``pooled``, ``between_var``, ``own_weight`` and the shrinkage estimate ``est``.

    An area is usable if its direct estimate and sampling variance are non-null; other areas get the pooled mean.
    ``between_var`` (tau squared) is the smallest between-area variance that explains the observed heterogeneity
    (Paule and Mandel, 1982). With fewer than two usable areas, all four numeric columns are null.
    """
    require_unreserved(
        areas.columns, ["usable", "pooled", "between_var", "own_weight", "est"]
    )
    estimate, usable = as_column(estimate), F.isnotnull(estimate) & F.isnotnull(
        variance
    )
    variance = F.greatest(variance, F.lit(_MIN_VARIANCE))
    params = _fit_random_effects(
        checkpoint(
            areas.filter(usable).select(estimate.alias("y"), variance.alias("v"))
        )
    )
    pooled, tau2 = (F.lit(param).cast("double") for param in params)
    direct_weight = F.when(usable, tau2 / (tau2 + variance)).otherwise(0 * tau2)
    shrunk_estimate = F.when(
        usable, pooled + direct_weight * (estimate - pooled)
    ).otherwise(pooled)
    return areas.withColumns(
        {
            "usable": usable,
            "pooled": pooled,
            "between_var": tau2,
            "own_weight": direct_weight,
            "est": shrunk_estimate,
        }
    )


class _Heterogeneity(NamedTuple):
    pooled: float
    total: float  # Q statistic: the weighted sum of squared deviations from the pooled mean.
    fall: float  # Negative derivative of Q with respect to the between-area variance.


def _compute_heterogeneity(
    estimates: DataFrame, tau2: float, centre: float
) -> _Heterogeneity:
    """Compute Q in one pass, summing around ``centre`` (an approximate pooled mean) for numerical stability."""
    terms = estimates.selectExpr(
        f"1 / (v + {sql_double(tau2)}) AS w", f"y - {sql_double(centre)} AS d"
    )
    sum_exprs = (
        f"sum({weight} * {power})"
        for weight in ("w", "w * w")
        for power in ("1", "d", "d * d")
    )
    w, wd, wdd, ww, wwd, wwdd = terms.selectExpr(*sum_exprs).first()
    shift = wd / w
    return _Heterogeneity(
        centre + shift, wdd - shift * wd, wwdd - 2 * shift * wwd + shift**2 * ww
    )


def _fit_random_effects(estimates: DataFrame) -> tuple[float | None, float | None]:
    n, tau2, mean = estimates.selectExpr(
        "count(1)", "var_samp(y)", "sum(y / v) / sum(1 / v)"
    ).first()
    if n < 2:
        return None, None
    heterogeneity = _compute_heterogeneity(estimates, 0.0, mean)
    if heterogeneity.total <= n - 1:
        return heterogeneity.pooled, 0.0
    # The sample variance overestimates tau2 because it includes sampling error. 1 / Q is concave
    # and nearly linear, so applying Newton's method to it converges in a few passes.
    for _ in range(_MAX_ITERATIONS):
        heterogeneity = _compute_heterogeneity(estimates, tau2, heterogeneity.pooled)
        residual = heterogeneity.total / (n - 1) - 1
        if abs(residual) < _TOLERANCE:
            break
        tau2 = max(
            tau2 + residual * heterogeneity.total / heterogeneity.fall, tau2 / 16
        )
    return heterogeneity.pooled, tau2
