import numpy as np
import pytest

from tests.support import add_parquet_file, assert_rows, read_csv_rows, latest
from weighbridge.operators.resampling import flag_spikes, resample_to_grid
from weighbridge.plans.trees import tree_annual_growth_report
from weighbridge.sources.schemas import TREE_READINGS

READINGS = [
    ("a", 365.0, 90.0, None),
    ("a", 365.0, 110.0, None),
    ("a", 500.0, 2000.0, "spike"),
    ("a", 500.0, 1200.0, "spike"),
    ("a", 1095.0, 300.0, None),
    ("a", 1825.0, 200.0, None),
    ("a", 2189.9, 250.0, None),
    ("first is a spike", 10.0, 900.0, "spike"),
    ("first is a spike", 730.0, 40.0, None),
    ("judged once", 100.0, 1.0, None),
    ("judged once", 365.0, 10.0, None),
    ("judged once", 730.0, 100.0, "spike"),
    ("just five times", 200.0, 10.0, None),
    ("just five times", 365.0, 50.0, None),
    ("young", 364.0, 9000.0, None),
    (None, 365.0, 10.0, "no tree"),
    ("a", None, 10.0, "no age"),
    ("a", 0.0, 10.0, "impossible age"),
    ("a", 2e6, 10.0, "impossible age"),
    ("a", 500.0, None, "no circumference"),
    ("a", 365.0, 0.0, "impossible circumference"),
]


def test_report_writes_yearly_series_unused_readings_and_growth_summary(
    spark, tmp_path
):
    columns = ("reading_id", "tree", "age", "circumference")
    add_parquet_file(
        tmp_path,
        TREE_READINGS,
        [dict(zip(columns, (i, *row))) for i, row in enumerate(READINGS)],
    )
    expected = [
        ("a", 1, 10, 10),
        ("a", 2, 20, 10),
        ("a", 3, 30, 10),
        ("a", 4, 25, -5),
        ("a", 5, 20, -5),
    ]
    expected += [("first is a spike", 1, 2, 2), ("first is a spike", 2, 4, 2)]
    expected += [("judged once", 1, 1, 1), ("just five times", 1, 5, 5)]
    expected = [
        (tree, year, float(size), float(growth))
        for tree, year, size, growth in expected
    ]
    assert_rows(
        tree_annual_growth_report(spark, str(tmp_path), str(tmp_path)), expected
    )

    output_dir = latest(spark, tmp_path, "tree_annual_growth")
    assert_rows(spark.read.parquet(f"{output_dir}/yearly_series"), expected)
    unused_df = spark.read.parquet(f"{output_dir}/unused_readings").select(
        "reading_id", "reason"
    )
    assert_rows(unused_df, [(i, row[3]) for i, row in enumerate(READINGS) if row[3]])
    header, first_year, second_year, third_year, *_ = read_csv_rows(
        output_dir / "growth_by_year"
    )
    assert header == ["age_year", "n_trees", "mean_growth_cm", "se"] and third_year[
        :3
    ] == ["3", "1", "10.0"]
    assert list(map(float, first_year + second_year)) == pytest.approx(
        [1, 4, 4.5, (49 / 12) ** 0.5, 2, 2, 6, 4]
    )


def test_spike_detection_and_resampling_match_numpy_on_partitioned_series(
    spark, at_scale
):
    rng = np.random.default_rng(3)
    time = np.cumsum(rng.exponential(1, 3000))
    value = rng.choice([1.0, 2.0, 30.0], 3000)
    rows = [(None, *point) for point in zip(time.tolist(), value.tolist())]
    points = spark.createDataFrame(rows, "s int, t double, v double")
    is_spike = value > 5 * np.maximum(np.append(0, value[:-1]), np.append(value[1:], 0))
    assert_rows(
        flag_spikes(points, ["s"], "t", "v").select("t", "is_spike"),
        zip(time.tolist(), is_spike.tolist()),
    )

    steps = np.arange(1, int(time[-1] / 2.5) + 1)
    expected = np.interp(2.5 * steps, np.append(0, time), np.append(0, value))
    assert_rows(
        resample_to_grid(points, ["s"], "t", "v", 2.5).drop("s"),
        zip(steps.tolist(), expected.tolist()),
    )
