import itertools
import math
import random
import statistics

import numpy as np
import pytest

from tests.support import add_parquet_file, connect_duckdb
from weighbridge.operators.growth_curve import fit_points
from weighbridge.operators.growth_forecast import forecast_final_sizes
from weighbridge.plans import trees
from weighbridge.plans.trees.readings import read_series
from weighbridge.sources.schemas import TREE_READINGS

COMPLETE_READINGS_SQL = "FROM tree_readings WHERE tree IS NOT NULL AND age IS NOT NULL AND circumference IS NOT NULL"


def logistic(age, asymptote, midpoint, spread):
    return asymptote / (1 + np.exp(np.clip((midpoint - age) / spread, -200, 200)))


def write_readings(data_dir, readings):
    columns = ("tree", "age", "circumference")
    add_parquet_file(
        data_dir,
        TREE_READINGS,
        [
            {"reading_id": i, **dict(zip(columns, row))}
            for i, row in enumerate(readings)
        ],
    )
    return str(data_dir)


def grid_search_min_rmse(age, size, weight):
    def rmse(shift, log_spread):
        spread = math.exp(log_spread)
        unit_curve = logistic(age, 1, np.median(age) + shift * (spread + 200), spread)
        asymptote = max(
            np.sum(weight * unit_curve * size) / np.sum(weight * unit_curve**2), 0
        )
        return math.sqrt(
            np.average((size - asymptote * unit_curve) ** 2, weights=weight)
        )

    best_params = (0.0, 5.0)
    for radius, n_points in [(12, 41), *((0.6**k, 7) for k in range(14))]:
        grid = itertools.product(
            *(centre + np.linspace(-radius, radius, n_points) for centre in best_params)
        )
        best_params = min(grid, key=lambda params: rmse(*params))
    return rmse(*best_params)


def assert_curve_minimizes_rmse(spark, data_dir):
    sql = f"SELECT age, circumference, 1 / count(*) OVER (PARTITION BY tree) {COMPLETE_READINGS_SQL}"
    age, size, weight = np.array(connect_duckdb(data_dir).execute(sql).fetchall()).T
    curve = trees.tree_growth_curve(spark, data_dir).first()
    assert (curve.n_trees, curve.n_readings) == (round(weight.sum()), len(age))
    assert curve.top > 0 and curve.spread > 0
    residuals = size - logistic(age, curve.top, curve.midpoint, curve.spread)
    assert curve.rmse == pytest.approx(
        math.sqrt(np.average(residuals**2, weights=weight)), rel=1e-9
    )
    assert curve.rmse <= 1.0001 * grid_search_min_rmse(age, size, weight)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_pooled_curve_minimizes_rmse(spark, either_scale, request, tables):
    assert_curve_minimizes_rmse(spark, request.getfixturevalue(tables))


GROWTH_CURVES = {
    "exponential": lambda age: math.exp(min(age, 2000) / 400),
    "step": lambda age: 100.0 * (age > 900),
    "shrinking": lambda age: 300 - min(age, 2000) / 10,
    "straight": lambda age: min(age, 2000) / 10,
    "negative": lambda age: -50.0,
}


@pytest.mark.parametrize("wild_ages", [[], [1e9]])
@pytest.mark.parametrize("shape", GROWTH_CURVES)
def test_pooled_curve_handles_non_sigmoid_data(spark, tmp_path, shape, wild_ages):
    rng = random.Random(shape)
    ages = [rng.uniform(0, 2000) for _ in range(200)] + wild_ages
    readings = [
        (f"t{rng.randrange(9)}", age, GROWTH_CURVES[shape](age) + rng.gauss(0, 2))
        for age in ages
    ]
    assert_curve_minimizes_rmse(spark, write_readings(tmp_path, readings))


def test_fit_is_no_worse_than_grid_search_on_small_noisy_samples():
    rng = np.random.default_rng(0)
    for _ in range(40):
        n = rng.choice([3, 4, 6, 12])
        age = np.sort(rng.lognormal(5, 2, n))
        weight = rng.lognormal(0, 2, n)
        size = 100.0 * (age > rng.choice(age)) + rng.normal(0, rng.choice([5, 50]), n)
        log_asymptote, midpoint, log_spread = fit_points(age, size, weight)
        weighted_sse = (
            weight
            @ (
                size
                - logistic(age, math.exp(log_asymptote), midpoint, math.exp(log_spread))
            )
            ** 2
        )
        for spread in np.geomspace(1e-3, 1e7, 100):
            unit_curves = logistic(
                age,
                1,
                np.add.outer(age, spread * np.linspace(-10, 10, 41)).reshape(-1, 1),
                spread,
            )
            asymptotes = np.maximum(
                unit_curves @ (weight * size) / (unit_curves**2 @ weight), 0
            )
            assert (
                weighted_sse
                <= 1.001
                * ((size - asymptotes[:, None] * unit_curves) ** 2 @ weight).min()
            )


def test_curve_parameters_are_null_with_two_distinct_ages(spark, tmp_path):
    data_dir = write_readings(
        tmp_path, [("a", 1.0, 5.0), ("a", 2.0, 6.0), ("b", 2.0, 7.0), ("b", 3.0, None)]
    )
    assert tuple(trees.tree_growth_curve(spark, data_dir).first()) == (
        2,
        3,
        None,
        None,
        None,
        None,
    )


def test_forecasts_recover_known_curves_despite_decimal_point_errors(spark, tmp_path):
    rng = random.Random(1)
    curves = {
        f"t{i}": (rng.uniform(120, 280), rng.gauss(800, 80), rng.gauss(350, 30))
        for i in range(200)
    }
    readings = [("once", 400.0, 50.0), ("never", 5.0, 0.0), (None, 5.0, 9.0)]
    for i, (tree, curve) in enumerate(curves.items()):
        ages = np.linspace(90, 2100, 5000 if i == 0 else 12)
        outlier_index = rng.randrange(24)
        for j, age in enumerate(ages):
            readings.append(
                (
                    tree,
                    age,
                    logistic(age, *curve)
                    * rng.gauss(1, 0.02)
                    * (10 if j == outlier_index else 1),
                )
            )
    forecasts_df = trees.tree_final_size_forecast(
        spark, write_readings(tmp_path, readings)
    )
    actual = {row.tree: row for row in forecasts_df.collect()}

    assert set(actual) == {*curves, "once", "never"}
    assert tuple(actual["never"]) == ("never", 0, *[None] * 7)
    assert actual["t0"].n_readings == 5000
    errors = [
        abs(actual[tree].final_size / curve[0] - 1) for tree, curve in curves.items()
    ]
    assert statistics.median(errors) < 0.02 and max(errors) < 0.08
    assert sum(
        actual[tree].lwr <= curve[0] <= actual[tree].upr
        for tree, curve in curves.items()
    ) >= 0.9 * len(curves)
    assert actual["once"].upr / actual["once"].lwr > 2


@pytest.mark.parametrize(
    "n_ages, per_age, slip_every",
    [(5000, 1, 0), (5000, 1, 100), (5000, 1, 20), (12, 4, 4)],
)
def test_forecast_is_robust_to_outliers_in_dense_readings(
    spark, tmp_path, n_ages, per_age, slip_every
):
    ages = np.repeat(np.linspace(90, 2100, n_ages), per_age)
    sizes = logistic(ages, 200, 800, 350) * np.random.default_rng(3).normal(
        1, 0.02, len(ages)
    )
    if slip_every:
        sizes[::slip_every] *= 10
    data_dir = write_readings(tmp_path, zip(itertools.repeat("t"), ages, sizes))
    forecast = trees.tree_final_size_forecast(spark, data_dir).first()
    assert (
        forecast.final_size == pytest.approx(200, rel=0.02)
        and forecast.lwr < 200 < forecast.upr
    )


def test_forecasts_from_early_readings_predict_later_readings(spark, data):
    readings_df = read_series(spark, data)
    curves_df = forecast_final_sizes(
        readings_df.filter("age < 1400"), "tree", "age", "circumference"
    ).filter("n_readings > 5")
    holdout_rows = (
        readings_df.filter("age > 2000 AND circumference > 0")
        .join(curves_df, "tree")
        .collect()
    )
    errors = [
        abs(logistic(r.age, r.final_size, r.midpoint, r.spread) / r.circumference - 1)
        for r in holdout_rows
    ]
    assert len(errors) > 500 and statistics.median(errors) < 0.05


def test_bootstrap_se_approximates_analytic_se_and_is_reproducible(spark, data):
    final_readings_sql = f"{COMPLETE_READINGS_SQL} AND age > 0 QUALIFY age = max(age) OVER (PARTITION BY tree)"
    rates = (
        connect_duckdb(data)
        .execute(
            f"SELECT 36.5 * avg(circumference / age) FROM ({final_readings_sql}) GROUP BY tree"
        )
        .fetchall()
    )
    actual = trees.tree_growth_bootstrap(spark, data).first()
    assert (actual.n_trees, actual.est) == pytest.approx(
        (len(rates), np.mean(rates)), rel=1e-12
    )
    assert actual.se == pytest.approx(
        np.std(rates, ddof=1) / math.sqrt(len(rates)), rel=0.12
    )
    assert actual.upr - actual.lwr == pytest.approx(2 * 1.959963984540054 * actual.se)
    assert trees.tree_growth_bootstrap(spark, data).first() == actual
    assert trees.tree_growth_bootstrap(spark, data, seed=1).first().se != actual.se


def test_bootstrap_se_is_null_for_single_tree(spark, tmp_path):
    data_dir = write_readings(
        tmp_path,
        [("a", 10.0, 10.0), ("a", 10.0, 30.0), ("b", 0.0, 1.0), ("a", 20.0, None)],
    )
    assert tuple(trees.tree_growth_bootstrap(spark, data_dir).first()) == (
        1,
        73.0,
        None,
        None,
        None,
    )
