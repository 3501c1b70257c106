import math

import numpy as np
import pytest

from tests.support import add_parquet_file, assert_rows, connect_duckdb
from weighbridge.operators.design import WideReplicates
from weighbridge.operators.joint_tests import wald_equality_tests
from weighbridge.plans.buildings import building_division_tests
from weighbridge.plans.buildings.records import ACTIVITIES
from weighbridge.sources.schemas import BUILDING_REPLICATES, BUILDINGS


def reference_chi_squared_tail(chi2, dof):
    """Return the chi-squared upper-tail probability, using a recurrence on the degrees of freedom."""
    if dof <= 2:
        return math.erfc(math.sqrt(chi2 / 2)) if dof == 1 else math.exp(-chi2 / 2)
    return reference_chi_squared_tail(chi2, dof - 2) + (chi2 / 2) ** (
        dof / 2 - 1
    ) * math.exp(-chi2 / 2) / math.gamma(dof / 2)


def reference_joint_tests(data_dir):
    valid_buildings_sql = f"""
        SELECT *, TRY_CAST(trim(pba) AS INTEGER) AS activity FROM buildings
        WHERE zwkhrs = 0 AND zsqft = 0 AND finalwt > 0 AND sqft > 0 AND cendiv BETWEEN 1 AND 9
            AND wkhrs IS NOT NULL AND activity IN {ACTIVITIES}
    """
    for activity, rows in (
        connect_duckdb(data_dir).sql(valid_buildings_sql).df().groupby("activity")
    ):
        weights = np.column_stack(
            [
                rows.finalwt,
                rows[list(BUILDING_REPLICATES)].fillna(0).clip(lower=0) + 0.1,
            ]
        )
        division_masks = [
            (rows.cendiv == code).to_numpy(bool) for code in sorted(set(rows.cendiv))
        ]
        for basis, w in (
            ("building", weights),
            ("area", weights * rows.sqft.to_numpy()[:, None]),
        ):
            means = np.array(
                [
                    rows.wkhrs.to_numpy()[mask] / 168 @ w[mask] / w[mask].sum(axis=0)
                    for mask in division_masks
                ]
            )
            contrasts, dof, stats = (
                means[1:] - means[0],
                len(division_masks) - 1,
                (None, None),
            )
            covariance = (
                4
                * (contrasts[:, 1:] - contrasts[:, :1])
                @ (contrasts[:, 1:] - contrasts[:, :1]).T
                / 197
            )
            if dof and np.linalg.eigvalsh(covariance).min() >= 1e-12:
                chi2 = float(
                    contrasts[:, 0] @ np.linalg.solve(covariance, contrasts[:, 0])
                )
                stats = [
                    0.0 if value < 1e-9 else value
                    for value in (chi2, reference_chi_squared_tail(chi2, dof))
                ]
            yield basis, int(activity), len(rows), dof, *stats


@pytest.mark.parametrize("tables", ["data", "awkward_data"])
def test_division_tests_match_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        building_division_tests(spark, data_dir), reference_joint_tests(data_dir)
    )


def test_null_and_negative_replicate_weights_are_zeroed_before_offset(spark, tmp_path):
    rng = np.random.default_rng(1)
    common_fields = {"pba": " 02", "zwkhrs": 0, "zsqft": 0, "finalwt": 1.0}
    rows = [
        {
            "pubid": i,
            "cendiv": i % 3 * 4 + 1 + (i == 11),
            "sqft": 1.0 + i,
            "wkhrs": rng.uniform(0, 168),
            **common_fields,
        }
        | {name: rng.choice([None, -3.0, 0.5, 1.5]) for name in BUILDING_REPLICATES}
        for i in range(12)
    ]
    add_parquet_file(tmp_path, BUILDINGS, rows)
    expected = list(reference_joint_tests(tmp_path))
    assert [row[2:4] for row in expected] == [(11, 2)] * 2 and all(
        row[4] > 0 for row in expected
    )
    assert_rows(building_division_tests(spark, str(tmp_path)), expected)


def test_wald_statistic_is_z_squared_for_two_levels_and_null_for_degenerate_groups(
    spark,
):
    groups = {
        "two": {"a": [1.0, 1.5, 0.5, 9.0], None: [4.0, 4.0, 4.0, None]},
        "alone": {"a": [1.0, 2.0, 3.0]},
        "parallel": {"a": [1.0, 2.0, 3.0], "b": [2.0, 3.0, 4.0]},
        None: {"a": [None, 2.0, 3.0], "b": [2.0, 1.0, 7.0]},
    }
    rows = [
        (group, level, replicate or None, 5, estimate)
        for group, levels in groups.items()
        for level, estimates in levels.items()
        for replicate, estimate in enumerate(estimates)
    ]
    estimates_df = spark.createDataFrame(
        rows, "g string, level string, replicate int, n bigint, estimate double"
    )
    degenerate_rows = [
        ("alone", 5, 0, None, None),
        ("parallel", 10, 1, None, None),
        (None, 10, 1, None, None),
    ]
    actual_df = wald_equality_tests(
        estimates_df, WideReplicates(weight="w", columns=(), fay=0.5), ["g"], "level"
    )
    assert_rows(
        actual_df,
        [("two", 10, 1, 9.0, reference_chi_squared_tail(9.0, 1)), *degenerate_rows],
    )
