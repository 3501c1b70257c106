import math

import pytest

from tests.support import assert_rows
from weighbridge.operators.balance import balance_table
from weighbridge.operators.contingency import (
    build_contingency_table,
    chi_squared_tests,
    two_by_two_tests,
)

TABLES = {
    "textbook": [[30, 10], [20, 25]],
    "transposed": [[30, 20], [10, 25]],
    "nearly even": [[10, 10], [10, 11]],
    "diagonal": [[4, 0, 0], [0, 4, 0], [0, 0, 4]],
    "one row": [[3, 4], [0, 0]],
    "huge and even": [[3 * 10**11, 10**11], [6 * 10**11, 2 * 10**11]],
}


def cells(table):
    return [(i, j, n) for i, row in enumerate(table) for j, n in enumerate(row)]


def test_chi_squared_matches_known_results(spark):
    rows = [(name, *cell) for name, table in TABLES.items() for cell in cells(table)]
    counts = spark.createDataFrame(rows, "name string, r int, c int, n bigint")
    results = {
        row.name: row[2:]
        for row in chi_squared_tests(counts, "r", "c", ["name"]).collect()
    }
    assert results["textbook"] == pytest.approx(
        (1, 8.162698, 6.949931, 0.008382), abs=1e-6
    )
    assert results["transposed"] == pytest.approx(results["textbook"])
    assert results["nearly even"][2:] == (0.0, 1.0)
    assert results["diagonal"] == pytest.approx((4, 24.0, 24.0, 13 * math.exp(-12)))
    assert results["one row"] == (0, None, None, None)
    assert results["huge and even"] == (1, 0.0, 0.0, 1.0)


def test_two_by_two_tests_exclude_nulls_per_flag(spark):
    rows = [
        (i == 0, None, True, j == 0)
        for i, j, n in cells(TABLES["textbook"])
        for _ in range(n)
    ]
    persons = spark.createDataFrame(
        [*rows, (None, None, True, True)], "a boolean, b boolean, c boolean, y boolean"
    )
    results = {
        row.var: row[1:]
        for row in two_by_two_tests(persons, ["a", "b", "c"], "y").collect()
    }
    assert results["a"] == pytest.approx(
        (85, 50, 8.162698, 6.949931, 0.008382), abs=1e-6
    )
    assert results["b"] == (0, 0, None, None, None)
    assert results["c"] == (86, 51, None, None, None)


def test_contingency_table_includes_empty_cells_and_null_levels(spark):
    persons = spark.createDataFrame(
        [("a", 1)] * 2 + [(None, None)] * 2, "r string, c int"
    )
    p = math.erfc(math.sqrt(0.5))
    expected = [
        (r, c, 2 * ((r is None) == (c is None)), 1.0, 1, 1.0, p)
        for r in ("a", None)
        for c in (1, None)
    ]
    assert_rows(build_contingency_table(persons, "r", "c"), expected)


def test_contingency_table_supports_high_cardinality_columns(spark):
    cells = build_contingency_table(
        spark.range(10_002).selectExpr("id % 2 AS r", "id AS c"), "r", "c"
    )
    assert cells.select("r", "c").distinct().count() == 20_004
    summary_df = cells.groupBy("observed", "expected", "dof", "chi2").count()
    assert_rows(
        summary_df, [(observed, 0.5, 10_001, 10_002.0, 10_002) for observed in (0, 1)]
    )


def test_balance_table_infers_columns_and_preserves_display_order(spark):
    rows = (
        [("young", 1, "yes")] * 1200
        + [("young", 1, "no")] * 30
        + [("old", 1, "no")] * 5
        + [(None, 1, "yes")]
    )
    persons = spark.createDataFrame(rows, "age string, all_alike int, done string")
    table = balance_table(
        persons, ["all_alike", "age"], "done", {"age": ["young", "old"]}
    )
    assert table.columns == ["var", "level", "no", "yes", "pval"]
    assert [tuple(row) for row in table.collect()] == [
        ("all_alike", "1", " 2.8 (   35)", "97.2 (1,201)", None),
        ("age", "young", " 2.4 (   30)", "97.6 (1,200)", "p < 0.001"),
        ("age", "old", "100.0 (5)", None, ""),
        ("age", None, None, "100.0 (1)", ""),
    ]
