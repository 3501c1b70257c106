import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from weighbridge import (
    LongReplicates,
    WideReplicates,
    period_change,
    replicate_errors,
    survey_estimate,
    weighted_means,
)
from weighbridge.operators.reshape import union_with_source, to_long

Z_95 = 1.959963984540054
SCHEMA = "id int, g string, x double, kind string, w double, r1 double, r2 double"
WIDE_DESIGN = WideReplicates(weight="w", columns=["r1", "r2"])


@pytest.fixture
def units(spark):
    return spark.createDataFrame(
        [(1, "a", 10.0, "p", 1.0, 1.5, 0.5), (2, "a", 20.0, "q", 1.0, 0.5, 1.5)], SCHEMA
    )


def make_long_design(units, **options):
    weights = to_long(units.drop("w"), ["id"], "r", "repl", "w", name_type="int")
    return LongReplicates(
        weight="w", table=weights, on=["id"], replicate="repl", **options
    )


def test_mean_matches_hand_calculation(units):
    assert_rows(
        survey_estimate(units, WIDE_DESIGN, "x", "g"),
        [("a", 2, 0, 2, 15.0, 5.0, 15 - 5 * Z_95, 15 + 5 * Z_95)],
    )


def test_proportion_intervals_are_clipped_and_booleans_are_averaged(units):
    assert_rows(
        survey_estimate(units, WIDE_DESIGN, "kind"),
        [(kind, 1, 0, 2, 0.5, 0.5, 0.0, 1.0) for kind in "pq"],
    )
    estimates = survey_estimate(
        units.withColumn("is_p", F.col("kind") == "p"), WIDE_DESIGN, "is_p"
    )
    assert_rows(estimates.select("est", "se"), [(0.5, 0.5)])


@pytest.mark.parametrize("fay", [0.0, 0.3])
def test_standard_error_scales_with_fay_factor(units, fay):
    assert survey_estimate(
        units, replace(WIDE_DESIGN, fay=fay), "x"
    ).first().se == pytest.approx(2.5 / (1 - fay))


@pytest.mark.parametrize("n_replicates", [1, 5, 6, 13])
def test_wide_and_long_designs_match_numpy(spark, n_replicates):
    rng = random.Random(n_replicates)
    replicate_columns = [f"r{r}" for r in range(1, n_replicates + 1)]
    rows = [
        (i, i % 2, *(rng.uniform(1, 9) for _ in range(3 + n_replicates)))
        for i in range(12)
    ]
    units = spark.createDataFrame(
        rows, ["id", "g", "x", "size", "w", *replicate_columns]
    )
    expected = []
    for g in (0, 1):
        _, _, x, size, *weights = np.array(rows[g::2]).T
        est, *replicates = (np.average(x, weights=w * size) for w in weights)
        expected.append(
            (
                g,
                n_replicates,
                float(est),
                2 * math.sqrt(np.mean((np.array(replicates) - est) ** 2)),
            )
        )
    for design in (
        WideReplicates(weight="w", columns=replicate_columns),
        make_long_design(units),
    ):
        assert_rows(
            survey_estimate(units, design, "x", "g", size="size").select(
                "g", "n_repl", "est", "se"
            ),
            expected,
        )


def test_computes_standard_error_for_custom_statistic_of_totals(units):
    for design in (WIDE_DESIGN, make_long_design(units)):
        totals = design.totals(units, ["g"], {"w": F.lit(1), "all of x": "x"})
        errors = replicate_errors(
            totals.withColumn("estimate", F.col("all of x") - F.col("w")), design, ["g"]
        )
        assert_rows(errors.select("est", "se"), [(28.0, 10.0)])


def test_proportional_replicate_weights_give_zero_standard_error(units):
    proportional_df = units.withColumns(
        {"r1": F.col("w") * 0.1, "r2": F.col("w") * 7.3, "x": F.col("x") / 3}
    )
    assert survey_estimate(proportional_df, WIDE_DESIGN, "x").first().se == 0.0


def test_propagate_and_skip_missing_data_policies(spark):
    valid_row = (10.0, "p", 1.0, 1.0, 1.0)
    invalid_rows = {
        "no value": (None, "p", 1.0, 1.0, 1.0),
        "no weight": (20.0, "p", None, 1.0, 1.0),
        "no replicate": (20.0, "p", 1.0, None, 1.0),
        "cancelled": (20.0, "p", 1.0, -1.0, 1.0),
    }
    rows = [
        (2 * i + j, g, *row)
        for i, (g, invalid_row) in enumerate(invalid_rows.items())
        for j, row in enumerate([valid_row, invalid_row])
    ]
    units = spark.createDataFrame(rows, SCHEMA)
    expected = {
        "propagate": [
            (2, None, None),
            (2, None, None),
            (2, 15.0, None),
            (2, 15.0, None),
        ],
        "skip": [
            (2, 10.0, 0.0),
            (2, 10.0, 0.0),
            (2, 15.0, math.sqrt(50)),
            (1, 15.0, 0.0),
        ],
    }
    for policy, expected_rows in expected.items():
        for design in (
            replace(WIDE_DESIGN, missing=policy),
            make_long_design(units, missing=policy),
        ):
            estimates = survey_estimate(units, design, "x", "g").select(
                "g", "n_repl", "est", "se"
            )
            assert_rows(
                estimates, [(g, *row) for g, row in zip(invalid_rows, expected_rows)]
            )


def test_unmatched_unit_is_counted_and_nulls_standard_error_unless_skipped(units):
    design = make_long_design(units.filter("id = 1"))
    assert_rows(
        survey_estimate(units, design, "x").select("n", "n_unmatched", "est", "se"),
        [(2, 1, 15.0, None)],
    )
    assert survey_estimate(
        units, replace(design, missing="skip"), "x"
    ).first().se == pytest.approx(10.0)


def test_integer_columns_and_names_with_spaces_are_accepted(spark):
    schema = "`the group` string, `the x` int, size int, `w 0` int, `w 1` int"
    units = spark.createDataFrame(
        [("a", 2_000_000_000, 2_000_000_000, 3, 1)] * 2, schema
    )
    design = WideReplicates(weight="w 0", columns=["w 1"])
    assert (
        survey_estimate(units, design, "the x", "the group", size="size").first().est
        == 2e9
    )


@pytest.mark.parametrize(
    ("request_of", "message"),
    [
        (lambda units: survey_estimate(units, WIDE_DESIGN, "absent"), "absent"),
        (
            lambda units: survey_estimate(units, WIDE_DESIGN, "x", ["g", "absent"]),
            "absent",
        ),
        (
            lambda units: survey_estimate(units, WIDE_DESIGN, ["x", "kind"]),
            "exactly one",
        ),
        (lambda units: survey_estimate(units, WIDE_DESIGN, "g", "g"), "different"),
        (lambda units: survey_estimate(units.drop("r2"), WIDE_DESIGN, "x"), "r2"),
        (
            lambda units: survey_estimate(
                units, replace(WIDE_DESIGN, weight="kind"), "x"
            ),
            "numeric",
        ),
        (
            lambda units: survey_estimate(
                units.drop("id"), make_long_design(units), "x"
            ),
            "id",
        ),
        (
            lambda units: survey_estimate(
                units, replace(make_long_design(units), replicate="r"), "x"
            ),
            "replicate table",
        ),
        (
            lambda units: survey_estimate(
                units.withColumn("x", F.current_date()), WIDE_DESIGN, "x"
            ),
            "type date",
        ),
        (
            lambda units: survey_estimate(
                units.withColumnRenamed("g", "se"), WIDE_DESIGN, "x", "se"
            ),
            "rename",
        ),
        (
            lambda units: survey_estimate(units, WIDE_DESIGN, "x", confidence=1.0),
            "confidence",
        ),
        (lambda units: replace(WIDE_DESIGN, fay=1.0), "Fay"),
        (lambda units: replace(WIDE_DESIGN, missing="ignore"), "missing"),
    ],
)
def test_rejects_invalid_arguments_before_reading_data(units, request_of, message):
    unreadable_df = units.filter(F.raise_error("the data were read").isNull())
    with pytest.raises(ValueError, match=message):
        request_of(unreadable_df)


def test_period_change_requires_both_periods_and_is_antisymmetric(spark):
    schema = "g string, est double, se double"
    earlier_df = spark.createDataFrame(
        [(None, 1.0, 3.0), ("gap", None, None), ("gone", 1.0, 1.0)], schema
    )
    later_df = spark.createDataFrame([(None, 3.0, 4.0), ("gap", 2.0, 1.0)], schema)
    combined_df = union_with_source({2009: earlier_df, 2015: later_df}, "year")
    for years, diff in (((2009, 2015), 2.0), ((2015, 2009), -2.0)):
        expected = [
            (None, diff, 5.0, diff - 5 * Z_95, diff + 5 * Z_95),
            ("gap", None, None, None, None),
        ]
        assert_rows(period_change(combined_df, ["g"], "year", *years), expected)


def test_weighted_mean_excludes_skipped_values_from_denominator(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (3, None, 3.0)], "a int, b int, w double")
    assert_rows(weighted_means(df, ["a", "b"], "w"), [(2, 2.5, None)])
    assert_rows(weighted_means(df, ["a", "b"], "w", missing="skip"), [(2, 2.5, 1.0)])
