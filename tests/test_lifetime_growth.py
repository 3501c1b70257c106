"""Tests for lifetime growth (up to the final reading): edge cases and shuffle volume."""

import math

import pytest

from tests.support import add_parquet_file, assert_rows
from weighbridge.operators.joins import get_skew_sample_size
from weighbridge.plans.trees.growth import _compute_lifetime_rates, tree_lifetime_growth
from weighbridge.plans.trees.readings import SERIES_TABLE

N_ROWS, N_TREES, N_TASKS = 30_000, 100, 4


def run_lifetime_growth(spark, data_dir, readings):
    add_parquet_file(
        data_dir,
        SERIES_TABLE,
        [
            dict(zip(("reading_id", "tree", "age", "circumference"), row))
            for row in readings
        ],
    )
    return tree_lifetime_growth(spark, str(data_dir))


def count_shuffled_rows(df) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_in_subtree(
                node.plan()
                if node_type.endswith("QueryStageExec")
                else node.executedPlan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("sensor_age", ["id + 1", "7"], ids=["ages_differ", "ages_tie"])
def test_shuffle_size_scales_with_tree_count_not_reading_count(
    spark, at_scale, sensor_age
):
    readings_df = spark.range(0, N_ROWS, numPartitions=N_TASKS).selectExpr(
        "id AS reading_id",
        f"if(id % 3 = 0, 'sensor', string(id % {N_TREES})) AS tree",
        f"double(if(id % 3 = 0, {sensor_age}, id)) AS age",
        "2 * age AS circumference",
    )
    rates_df = _compute_lifetime_rates(readings_df)
    assert [row.mm_per_day for row in rates_df.collect()] == [2.0] * (N_TREES + 1)
    # Spark's rank limit also emits the next row, so each task shuffles two readings per tree.
    final_reading_rows = 2 * N_TASKS * (N_TREES + 1)
    skew_sample_rows = (N_TASKS + 1) * get_skew_sample_size(spark)
    assert (
        N_TREES < count_shuffled_rows(rates_df) <= final_reading_rows + skew_sample_rows
    )


def test_handles_ties_duplicates_and_incomplete_readings(spark, either_scale, tmp_path):
    readings = [
        *[
            (1, "tied", 5.0, 99.0),
            (2, "tied", 10.0, 10.0),
            (2, "tied", 10.0, 10.0),
            (3, "tied", 10.0, 40.0),
        ],
        *[
            (4, "", 4.0, 24.0),
            (5, "", 8.0, None),
            (6, "", None, 50.0),
            (None, "Tied", -2.0, 4.0),
        ],
        *[
            (7, "planted", -1.0, 3.0),
            (8, "planted", 0.0, 3.0),
            (9, "planted", 0.0, 4.0),
        ],
        *[(10, None, 3.0, 3.0), (11, None, 3.0, 3.0), (12, "unmeasured", 3.0, None)],
    ]
    expected = [
        ("tied", 10.0, 2.0, 73.0, 73.0),
        ("", 4.0, 6.0, 219.0, 73.0),
        ("Tied", -2.0, -2.0, -73.0, 73.0),
        ("planted", 0.0, None, None, 73.0),
    ]
    assert_rows(run_lifetime_growth(spark, tmp_path, readings), expected)


def test_negative_zero_age_is_normalized_and_nan_age_sorts_highest(spark, tmp_path):
    readings = [
        (1, "zero", -0.0, 3.0),
        (2, "nan", math.nan, 3.0),
        (3, "nan", math.nan, 4.0),
        (4, "nan", math.inf, 5.0),
    ]
    nan_row, zero_row = (
        run_lifetime_growth(spark, tmp_path, readings).orderBy("tree").collect()
    )
    assert math.isnan(nan_row.final_age) and math.isnan(nan_row.mm_per_day)
    assert (str(zero_row.final_age), zero_row.mm_per_day) == ("0.0", None)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert_rows(run_lifetime_growth(spark, tmp_path, []), [])
