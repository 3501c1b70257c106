"""Check that approximate jobs match the exact results within their stated error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import connect_duckdb, settings
from weighbridge.operators.quantile_summary import (
    approximate_weighted_quantiles,
    build_quantile_sketch,
)
from weighbridge.plans import batting, buildings, trees
from weighbridge.session import TASK_ROWS_KEY

parametrize_datasets = pytest.mark.parametrize("tables", ["data", "awkward_data"])

SIZES_BY_YEAR_SQL = """
    SELECT floor(age / 365), list(circumference) FROM tree_readings
    WHERE age IS NOT NULL AND circumference IS NOT NULL GROUP BY 1
"""
AREAS_SQL = """
    SELECT TRY_CAST(trim(pba) AS INTEGER), list(sqft), list(finalwt) FROM buildings
    WHERE zsqft = 0 AND sqft IS NOT NULL AND finalwt > 0 GROUP BY 1
"""
PLAYERS_SQL = """
    SELECT span, if(span = 'season', yearid, floor(yearid / 10) * 10), count(*), count(DISTINCT playerid)
    FROM (SELECT *, unnest(['season', 'decade']) AS span FROM batting)
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL GROUP BY ALL
"""


@parametrize_datasets
def test_growth_chart_ranks(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sizes = dict(connect_duckdb(data_dir).execute(SIZES_BY_YEAR_SQL).fetchall())
    chart = trees.tree_growth_chart_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in chart) == [
        (year, pct) for year in sorted(sizes) for pct in (5, 25, 50, 75, 95)
    ]
    for year, pct, n, quantile in chart:
        exact = np.array(sizes[year])
        assert n == len(exact)
        assert (
            100 * np.mean(exact < quantile) <= pct + 0.2
            and 100 * np.mean(exact <= quantile) >= pct - 0.2
        )


@parametrize_datasets
def test_distinct_players(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(connect_duckdb(data_dir).execute(PLAYERS_SQL).fetchall())
    result = sorted(batting.batting_distinct_players_approx(spark, data_dir).collect())
    assert [row[:3] for row in result] == [row[:3] for row in exact]
    assert [row.players for row in result] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def assert_weighted_rank(values, weights, quantile, prob, error):
    values = np.array(values)
    weights = np.array(weights) / np.sum(weights)
    assert quantile in values
    assert (
        weights[values < quantile].sum() <= prob + error
        and weights[values <= quantile].sum() >= prob - error
    )


@parametrize_datasets
def test_area_quantile_ranks(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = {
        pba: (areas, weights)
        for pba, areas, weights in connect_duckdb(data_dir)
        .execute(AREAS_SQL)
        .fetchall()
    }
    result = buildings.building_area_quantiles_approx(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result) == 5 * len(groups)
    for pba, pct, n, area in result:
        assert n == len(groups[pba][0])
        assert_weighted_rank(*groups[pba], area, pct / 100, 0.005)


def test_weighted_rank_error_is_bounded_with_skewed_weights_and_many_ties(spark):
    rng = np.random.default_rng(5)
    n = 40_000
    probs = np.linspace(0.02, 0.98, 49).tolist()
    groups = {
        "skewed": (rng.normal(size=n), rng.pareto(0.7, n)),
        "tied": (
            np.where(rng.random(n) < 0.6, 7.0, np.rint(rng.normal(7, 300, n))),
            rng.lognormal(0, 3, n),
        ),
        None: (np.arange(float(n)), np.geomspace(1e-12, 1e-9, n)),
    }
    columns = [np.repeat(list(groups), n), *map(np.concatenate, zip(*groups.values()))]
    df = spark.createDataFrame(pa.table(columns, ["g", "x", "w"])).repartition(3)
    with settings(spark, {TASK_ROWS_KEY: "15000"}):
        result = approximate_weighted_quantiles(
            df, ["g"], "x", "w", probs, rank_error=0.01
        ).collect()
    assert {row.g: row.n for row in result} == dict.fromkeys(groups, n)
    for row in result:
        assert row.quantiles == sorted(row.quantiles)
        for prob, quantile in zip(probs, row.quantiles):
            assert_weighted_rank(*groups[row.g], quantile, prob, 0.01)


def test_sketch_size_is_bounded_for_high_cardinality_input(spark):
    df = spark.range(0, 300_000, 1, 2).selectExpr(
        "0 AS g", "id AS x", "1 + id % 5 AS w"
    )
    assert (
        build_quantile_sketch(df, ["g"], "x", "w", rank_error=0.01).count() <= 2 * 301
    )
