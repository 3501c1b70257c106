import numpy as np
import pytest

from tests.support import assert_rows, connect_duckdb
from weighbridge import WideReplicates
from weighbridge.operators.regression import fit_additive_model, fit_survey_regression
from weighbridge.plans import buildings

VALID_BUILDINGS_SQL = """
    SELECT cendiv, TRY_CAST(trim(pba) AS INTEGER) AS activity, wkhrs, finalwt FROM buildings
    WHERE zwkhrs = 0 AND zsqft = 0 AND finalwt > 0 AND cendiv IS NOT NULL AND wkhrs IS NOT NULL
        AND activity IN (2, 4, 6, 8, 18, 23, 24, 25, 26)
"""


def fit_with_dummies(records):
    row_codes, column_codes, y, w = np.array(records).T
    x = np.column_stack(
        [codes == level for codes in (row_codes, column_codes) for level in set(codes)]
    )
    fitted = (
        x @ np.linalg.lstsq(x * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=1e-10)[0]
    )
    cell_masks = {
        (r, c): (row_codes == r) & (column_codes == c) for r, c, _, _ in records
    }
    return [
        (
            *cell,
            int(mask.sum()),
            float(np.average(y[mask], weights=w[mask])),
            float(fitted[mask][0]),
        )
        for cell, mask in cell_masks.items()
    ]


@pytest.mark.parametrize("tables", ["small_data", "data", "awkward_data"])
def test_effects_match_row_level_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = fit_with_dummies(
        connect_duckdb(data_dir).execute(VALID_BUILDINGS_SQL).fetchall()
    )
    assert_rows(buildings.building_hours_effects(spark, data_dir), expected)


def test_additive_model_handles_disconnected_design(spark):
    block = [(0, 0, 1.0, 2.0), (0, 1, 5.0, 1.0), (1, 0, 2.0, 7.0), (1, 1, 9.0, 3.0)]
    records = [
        *block,
        *((r + 2, c + 2, 3 * y, w * 1e4) for r, c, y, w in block),
        (9, 4, 8.0, 0.1),
    ]
    units_df = spark.createDataFrame(records, "r int, c int, y double, w double")
    assert_rows(
        fit_additive_model(units_df, "y", "w", "r", "c", range(6)),
        fit_with_dummies(records),
    )


def test_regression_is_stable_for_large_x_and_requires_two_distinct_x_values(spark):
    large_x_rows = [
        ("far", 1e9 + i, 2.0 * i, 1.0 + i, float(i == 0), 3.0) for i in range(4)
    ]
    constant_x_rows = [("flat", 0.1, float(i), 1.0 + i, 1.0, 1.0) for i in range(3)]
    units_df = spark.createDataFrame(
        large_x_rows + constant_x_rows,
        "g string, x double, y double, w double, r1 double, r2 double",
    )
    fits_df = fit_survey_regression(
        units_df,
        WideReplicates(weight="w", columns=["r1", "r2"], missing="skip"),
        "x",
        "y",
        ["g"],
    )
    assert_rows(
        fits_df,
        [
            ("far", 4, -2e9, 2.0, 0.0, 2.0, 2.0),
            ("flat", 3, None, None, None, None, None),
        ],
    )
