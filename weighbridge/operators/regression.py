"""Weighted least squares computed from aggregates, without collecting or iterating over the records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_array, sql_double
from weighbridge.operators.design import SurveyDesign
from weighbridge.operators.estimation import (
    replicate_errors,
    with_interval,
    without_noise,
)
from weighbridge.operators.joins import lookup_join
from weighbridge.operators.weighted import weighted_mean
from weighbridge.validation import require_columns, require_numeric
from weighbridge.workspace import checkpoint


def fit_survey_regression(
    units: DataFrame,
    design: SurveyDesign,
    x: str,
    y: str,
    by: Sequence[str],
    confidence: float = 0.95,
) -> DataFrame:
    """Regress ``y`` on ``x`` within each group.

    Returns ``n``, ``intercept``, ``slope`` and the slope's ``se``, ``lwr`` and ``upr``. The model is
    refitted for every replicate. Negative weights are treated as 0, and a fit requires two distinct
    ``x`` values with positive weight.
    """
    require_numeric(units, [x, y])
    design = replace(design, negative_as_zero=True)
    # Centre x on the group mean to avoid catastrophic cancellation in the sums of squares when x has low variance.
    group_means = units.groupBy(*by).agg(
        weighted_mean(x, design.weight, "skip").alias("_centre")
    )
    joined = lookup_join(units, group_means, by, spread_by=[x, y, design.weight])
    dx = f"({quoted(x)} - _centre)"
    raw_x = quoted(x)
    raw_y = quoted(y)
    products = {
        "w": "1D",
        "x": raw_x,
        "y": raw_y,
        "d": dx,
        "dd": f"{dx} * {dx}",
        "dy": f"{dx} * {raw_y}",
    }
    totals = design.totals(
        joined,
        by,
        {f"_{name}": F.expr(sql) for name, sql in products.items()},
        {"_span": x},
    )
    fits = totals.selectExpr(
        "*",
        "if(_span_min < _span_max, try_divide(_dy - _d * _y / _w, _dd - _d * _d / _w), NULL) AS estimate",
        "try_divide(_y - estimate * _x, _w) AS intercept",
    )
    estimates = with_interval(
        replicate_errors(fits, design, by, carry=["intercept"]), confidence
    )
    return without_noise(estimates, ["intercept", "est", "lwr", "upr"]).select(
        *by, "n", "intercept", F.col("est").alias("slope"), "se", "lwr", "upr"
    )


def fit_additive_model(
    units: DataFrame,
    value: str,
    weight: str,
    row: str,
    column: str,
    column_levels: Sequence[object],
) -> DataFrame:
    """Fit additive row and column effects, returning ``n``, ``observed`` (weighted mean) and ``fitted`` per cell.

    Values must be non-null and weights positive. ``row`` may have any cardinality: its effects are
    partialled out in Spark (Frisch and Waugh, 1933), leaving one equation per column level.
    """
    require_columns(units, [row, column])
    require_numeric(units, [value, weight])
    levels = F.lit(list(column_levels))
    indices = range(len(column_levels))
    summands = {
        "_n": "1L",
        "_w": quoted(weight),
        "_s": f"{quoted(weight)} * {quoted(value)}",
    }
    row_totals = checkpoint(
        units.withColumn("_place", F.array_position(levels, F.col(column)) - 1)
        .filter("_place >= 0")
        .groupBy(row)
        .agg(
            *(F.expr(f"sum({sql}) AS {name}_all") for name, sql in summands.items()),
            *(
                F.expr(
                    sql_array(f"sum(if(_place = {i}, {sql}, 0))" for i in indices)
                ).alias(name)
                for name, sql in summands.items()
            ),
        )
    )
    column_effects = [
        sql_double(effect) for effect in _solve_column_effects(row_totals, len(indices))
    ]
    row_effect = f"(_s_all - ({' + '.join(f'_w[{i}] * {column_effects[i]}' for i in indices)})) / _w_all"
    cells = (
        row_totals.select("*", F.posexplode(levels).alias("_place", column))
        .filter("_n[_place] > 0")
        .selectExpr(
            quoted(row),
            quoted(column),
            "_n[_place] AS n",
            "_s[_place] / _w[_place] AS observed",
            f"{row_effect} + {sql_array(column_effects)}[_place] AS fitted",
        )
    )
    return without_noise(cells, ["observed", "fitted"])


def _solve_column_effects(row_totals: DataFrame, n_levels: int) -> np.ndarray:
    """Solve the reduced normal equations. The solution is not unique, but the fitted values are."""
    pairs = list(combinations(range(n_levels), 2))
    sums = row_totals.selectExpr(
        *(
            f"coalesce(sum(_s[{i}] - _w[{i}] * (_s_all / _w_all)), 0D)"
            for i in range(n_levels)
        ),
        *(f"coalesce(sum(_w[{i}] * _w[{j}] / _w_all), 0D)" for i, j in pairs),
    ).first()
    adjacency = np.zeros((n_levels, n_levels))
    for (i, j), pair_weight in zip(pairs, sums[n_levels:]):
        adjacency[i, j] = adjacency[j, i] = pair_weight
    degree = adjacency.sum(axis=1)
    scale = np.divide(1, np.sqrt(degree), out=np.zeros(n_levels), where=degree > 0)
    laplacian = (np.diag(degree) - adjacency) * np.outer(scale, scale)
    return scale * np.linalg.lstsq(laplacian, scale * sums[:n_levels], rcond=1e-13)[0]
