import math

import pytest

from tests.awkward import generate_edge_case_rows
from tests.support import add_parquet_file, read_csv_rows, connect_duckdb, latest
from weighbridge.plans.buildings import building_hours_imputation
from weighbridge.sources.schemas import BUILDINGS

REPORTED_HOURS_SQL = """
    SELECT pubid, wkhrs, avg(wkhrs) OVER (PARTITION BY TRY_CAST(trim(pba) AS INTEGER))
    FROM buildings WHERE zwkhrs = 0 AND wkhrs BETWEEN 0 AND 168
"""


def impute(spark, data_dir, rows):
    add_parquet_file(data_dir, BUILDINGS, rows)
    return {
        row.pubid: row
        for row in building_hours_imputation(spark, str(data_dir)).collect()
    }


def test_model_outperforms_activity_mean_baseline_on_held_out_buildings(
    spark, data, tmp_path
):
    imputed = {
        row.pubid: row
        for row in building_hours_imputation(spark, data, tmp_path).collect()
    }
    reported = connect_duckdb(data).execute(REPORTED_HOURS_SQL).fetchall()
    model_rmse = math.sqrt(
        sum((imputed[key].predicted - hours) ** 2 for key, hours, _ in reported)
        / len(reported)
    )
    baseline_rmse = math.sqrt(
        sum((mean - hours) ** 2 for _, hours, mean in reported) / len(reported)
    )
    assert model_rmse < baseline_rmse
    assert {key: row.filled_hours for key, row in imputed.items() if row.reported} == {
        r[0]: r[1] for r in reported
    }

    summary = dict(zip(*read_csv_rows(latest(spark, tmp_path, "imputation_error"))))
    assert float(summary["model_rmse"]) == pytest.approx(model_rmse)
    assert baseline_rmse < float(summary["activity_mean_rmse"]) < 1.1 * baseline_rmse


def test_predicts_every_building_without_target_leakage(spark, either_scale, tmp_path):
    outlier_row = {"pubid": -2, "pba": "55", "sqft": 1e300, "zwkhrs": 0, "wkhrs": 169}
    rows = [*generate_edge_case_rows(BUILDINGS), {"pubid": -1}, outlier_row]
    perturbed_row = next(
        row for row in rows if row["zwkhrs"] == 0 and row["wkhrs"] == 0
    )
    before = impute(spark, tmp_path / "before", rows)
    assert len(before) == len(rows)
    assert all(0 <= row.predicted <= 168 for row in before.values())
    assert all(
        row.filled_hours == row.predicted for row in before.values() if not row.reported
    )
    assert impute(spark, tmp_path / "reordered", rows[::-1]) == before

    perturbed_row["wkhrs"] = 168.0
    after = impute(spark, tmp_path / "after", rows)
    assert (
        after[perturbed_row["pubid"]].predicted
        == before[perturbed_row["pubid"]].predicted
    )
    assert any(after[key].predicted != before[key].predicted for key in before)


def test_predictions_are_exact_when_activity_determines_hours(spark, tmp_path):
    rows = [
        {
            "pubid": i,
            "pba": str(i % 4),
            "sqft": 900 + i,
            "zwkhrs": 0,
            "wkhrs": 50 * (i % 4),
        }
        for i in range(200)
    ]
    assert all(
        row.predicted == row.filled_hours
        for row in impute(spark, tmp_path, rows).values()
    )
