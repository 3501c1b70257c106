"""Contingency tables and chi-squared tests.

Records are counted in a single aggregation. All later steps operate on the cell counts, and any
number of tables can be tested at once. The continuity correction (Yates, 1934) applies to 2x2
tables only, and the corrected deviation is clipped at zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.functions.numeric import snap_to_zero
from weighbridge.functions.stats import chi_squared_tail
from weighbridge.operators.joins import null_safe_join
from weighbridge.session import get_shuffle_partitions
from weighbridge.validation import require_columns
from weighbridge.workspace import checkpoint_aggregate


def chi_squared_tests(
    counts: DataFrame, row: str, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-squared test per ``by`` group, given one count ``n`` per cell.

    Returns ``n``, ``dof``, ``chi2``, ``chi2_yates`` and the Yates-corrected ``p_value``. Null is
    treated as a level, and cells may be absent or 0. The statistics are null for a table with a
    single row or column.
    """
    require_columns(counts, [row, column, *by, "n"])

    def sum_by(*keys: str) -> Column:
        return (
            F.sum("n").over(Window.partitionBy(*keys))
            if keys
            else counts.agg(F.sum("n")).scalar()
        )

    margins = counts.withColumns(
        {"_all": sum_by(*by), "_row": sum_by(*by, row), "_column": sum_by(*by, column)}
    )
    return _compute_chi_squared_tests(
        margins.withColumn(
            "_expected", F.expr("try_divide(double(_row) * _column, _all)")
        ),
        by,
    )


def two_by_two_tests(
    df: DataFrame, flags: Sequence[str], outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test each boolean column in ``flags`` against a boolean outcome, excluding nulls.

    Returns one row per group and flag (``var``) with ``n``, ``n_true`` (true outcomes), ``chi2``,
    ``chi2_yates`` and ``p_value``. Each flag needs only four counts, so all tests share one scan
    and one shuffle.
    """
    require_columns(df, [*flags, outcome, *by])
    y = quoted(outcome)
    cell_counts = [
        F.expr(
            f"struct(count_if({x} AND {y}) AS a, count_if({x} AND NOT {y}) AS b,"
            f" count_if(NOT {x} AND {y}) AS c, count_if(NOT {x} AND NOT {y}) AS d) AS {x}"
        )
        for x in map(quoted, flags)
    ]
    test_stats = (
        df.groupBy(*by)
        .agg(*cell_counts)
        .unpivot(list(by), None, "var", "_t")
        .selectExpr(
            *map(quoted, by),
            "var",
            "_t.a + _t.b + _t.c + _t.d AS n",
            "_t.a + _t.c AS n_true",
            # |observed - expected| is the same for all four cells. Decimals keep the products exact.
            "try_divide(double(abs(_t.a * 1BD * _t.d - _t.b * 1BD * _t.c)), n) AS _gap",
            "try_divide(pow(n, 3), 1D * (_t.a + _t.b) * (_t.c + _t.d) * n_true * (n - n_true)) AS _scale",
            "pow(_gap, 2) * _scale AS chi2",
            "pow(greatest(_gap - 0.5D, 0D), 2) * _scale AS chi2_yates",
            "1 AS dof",
        )
    )
    return _with_p_value(test_stats).drop("_gap", "_scale", "dof")


def build_contingency_table(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return all cells of a two-way table with ``observed``, ``expected`` and the test result.

    Empty cells are included. The cross product of the two margins is computed as a tiled
    equi-join, so both variables may have high cardinality.
    """
    require_columns(df, [row, column])
    level_cols = [F.col(quoted(row)).alias("_r"), F.col(quoted(column)).alias("_c")]
    counts = checkpoint_aggregate(df.groupBy(*level_cols).agg(F.count("*").alias("n")))
    tiles_per_axis = math.isqrt(get_shuffle_partitions(df.sparkSession)) + 1

    def build_tiled_margin(axis: str, other_axis: str) -> DataFrame:
        return (
            counts.groupBy(axis)
            .agg(F.expr(f"double(sum(n)) AS {axis}_total"))
            .withColumn(f"{axis}_tile", F.pmod(F.hash(axis), tiles_per_axis))
            .withColumn(
                f"{other_axis}_tile",
                F.expr(f"explode(sequence(0, {tiles_per_axis - 1}))"),
            )
        )

    grid = build_tiled_margin("_r", "_c").join(
        build_tiled_margin("_c", "_r"), ["_r_tile", "_c_tile"]
    )
    test_stats = chi_squared_tests(counts, "_r", "_c").selectExpr(
        "struct(n, dof, chi2_yates, p_value)"
    )
    cells = null_safe_join(grid, counts, ["_r", "_c"]).withColumn(
        "_test", test_stats.scalar()
    )
    return cells.selectExpr(
        f"_r AS {quoted(row)}",
        f"_c AS {quoted(column)}",
        "coalesce(n, 0) AS observed",
        "_r_total * _c_total / _test.n AS expected",
        "_test.dof",
        "_test.chi2_yates AS chi2",
        "_test.p_value",
    )


def _compute_chi_squared_tests(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute test statistics from cells that have a row total, column total and expected count."""
    sums = (
        cells.filter("n > 0")
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n"),
            # Proportions within a row sum to 1, so their sum over all cells is the number of rows.
            F.expr("bigint(rint(sum(n / _row))) AS _rows"),
            F.expr("bigint(rint(sum(n / _column))) AS _columns"),
            F.expr("count(1) AS _filled"),
            F.expr("sum(_expected) AS _expected"),
            F.expr("sum(pow(n - _expected, 2) / _expected) AS _of_filled"),
            F.expr("max(abs(n - _expected)) AS _gap"),
        )
    )
    test_stats = sums.selectExpr(
        *map(quoted, by),
        "n",
        "int((_rows - 1) * (_columns - 1)) AS dof",
        # An empty cell contributes its expected count, so empty cells need not be materialized.
        "if(dof > 0, _of_filled + if(_filled < _rows * _columns, n - _expected, 0D), NULL) AS chi2",
        "chi2 * if(dof = 1, pow(1 - 0.5D / greatest(_gap, 0.5D), 2), 1D) AS chi2_yates",
    )
    return _with_p_value(test_stats)


def _with_p_value(test_stats: DataFrame) -> DataFrame:
    return (
        test_stats.withColumns(
            {name: snap_to_zero(name) for name in ("chi2", "chi2_yates")}
        )
        .withColumn("p_value", chi_squared_tail("chi2_yates", "dof"))
        .withColumn("p_value", snap_to_zero("p_value"))
    )
