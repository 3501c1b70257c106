import pytest

from tests.support import assert_rows
from weighbridge import rake, trim_weights
from weighbridge.operators import calibration


def test_trimming_caps_weights_that_exceed_limit_after_redistribution(
    spark, either_scale
):
    weights = [("a", w) for w in (1.0, 1.0, 2.0, 16.0, 80.0)] + [
        (None, w) for w in (0.1, 0.2, 0.3)
    ]
    trimmed_df = trim_weights(
        spark.createDataFrame(weights, "g string, w double"), "w", ["g"], cap_ratio=2.0
    )
    assert_rows(
        trimmed_df.filter("g = 'a'").select("trimmed_wt"),
        [(5.0,), (5.0,), (10.0,), (40.0,), (40.0,)],
    )
    assert trimmed_df.filter("g IS NULL AND trimmed_wt = w").count() == 3


def test_global_trimming_requires_constant_group_key(spark, either_scale):
    units = spark.range(1, 101).selectExpr("pow(id, 3) AS w", "0 AS everyone")
    with pytest.raises(ValueError, match="constant"):
        trim_weights(units, "w", [], cap_ratio=2.0)
    trimmed_df = trim_weights(units, "w", ["everyone"], cap_ratio=2.0)
    assert_rows(
        trimmed_df.selectExpr("sum(trimmed_wt)", "max(trimmed_wt)"),
        [(5050.0**2, 2 * 5050.0**2 / 100)],
    )


def test_raking_matches_python_reference(spark, either_scale):
    cells = [
        ("r1", "c1", 4.0),
        ("r1", "c2", 1.0),
        ("r2", "c1", 2.0),
        ("free", "c2", 3.0),
        ("empty", "c1", 0.0),
    ]
    cells.append((None, "c2", 5.0))
    margins = {
        "r": {"r1": 10.0, "r2": 20.0, "empty": 5.0, "absent": 9.0},
        "c": {"c1": 12.0, "c2": 18.0},
    }
    rows = [(g, r, c, w + g * (w > 0)) for g in (0, 1) for r, c, w in cells]
    factors = dict.fromkeys(rows, 1.0)
    for _ in range(2):
        for column_index, margin in enumerate(margins.values(), start=1):
            for g in (0, 1):
                for level, target in margin.items():
                    level_rows = [
                        row
                        for row in rows
                        if row[0] == g and row[column_index] == level
                    ]
                    if total := sum(row[3] * factors[row] for row in level_rows):
                        factors.update(
                            {row: factors[row] * target / total for row in level_rows}
                        )

    targets = {
        name: spark.createDataFrame(list(margin.items()), [name, "target"])
        for name, margin in margins.items()
    }
    raked_df = rake(
        spark.createDataFrame(rows, "g int, r string, c string, w double"),
        "w",
        targets,
        sweeps=2,
        by=["g"],
    )
    assert_rows(
        raked_df.drop("r_target", "c_target"),
        [(*row, factor) for row, factor in factors.items()],
    )


def test_raking_treats_null_weights_as_zero(spark, either_scale):
    cells = spark.createDataFrame(
        [("a", 1.0), ("a", None), ("b", None), ("c", 2.0)], "r string, w double"
    )
    targets = {
        "r": spark.createDataFrame(
            [("a", 10.0), ("b", 5.0), ("c", 1.0)], ["r", "target"]
        )
    }
    raked_df = rake(cells, "w", targets, sweeps=2).select("r", "factor")
    assert_rows(raked_df, [("a", 10.0), ("a", 10.0), ("b", 1.0), ("c", 0.5)])


def test_many_small_groups_use_task_local_raking(spark, at_scale, monkeypatch):
    monkeypatch.delattr(calibration, "_rake_by_shuffles")
    cells = spark.range(30).selectExpr("id DIV 3 AS g", "'a' AS r", "1D AS w")
    targets = {"r": spark.createDataFrame([("a", 6.0)], ["r", "target"])}
    assert_rows(
        rake(cells, "w", targets, sweeps=1, by=["g"]).select("factor"), [(2.0,)] * 30
    )
