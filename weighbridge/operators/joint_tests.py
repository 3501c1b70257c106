"""Joint hypothesis tests for survey estimates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weighbridge.functions.numeric import snap_to_zero
from weighbridge.functions.stats import chi_squared_tail
from weighbridge.operators.design import SurveyDesign
from weighbridge.validation import (
    require_columns,
    require_group_columns,
    require_unreserved,
)


def wald_equality_tests(
    estimates: DataFrame,
    design: SurveyDesign,
    by: Sequence[str],
    level: str,
    min_eigenvalue: float = 1e-12,
) -> DataFrame:
    """Run a Wald test of equality across ``level``, returning ``n``, ``dof``, ``chi2`` and ``p_value`` per group.

    ``estimates`` has one row per group, level and replicate, as returned by ``replicate_means``. Each group
    is loaded into a single task. The covariance of the contrasts between levels is estimated from the
    replicates, which accounts for clustering and stratification. Replicates missing an estimate are dropped.

    The result is null if a group has only one level, if a level has no full-sample estimate, or if the
    covariance matrix is near-singular (has an eigenvalue below ``min_eigenvalue``).
    """
    require_group_columns(estimates, by)
    require_columns(estimates, [level, "replicate", "n", "estimate"])
    require_unreserved(by, ["n", "dof", "chi2", "p_value"])
    fay_scale, by = 1 / (1 - design.fay) ** 2, list(by)

    def compute_wald_statistic(estimate_matrix: np.ndarray) -> float | None:
        contrasts = estimate_matrix[:, 1:] - estimate_matrix[:, :1]
        deviations = contrasts[1:] - contrasts[0]
        deviations = deviations[np.isfinite(deviations).all(axis=1)]
        if not deviations.size:
            return None
        eigenvalues, eigenvectors = np.linalg.eigh(
            fay_scale * deviations.T @ deviations / len(deviations)
        )
        return (
            None
            if eigenvalues[0] < min_eigenvalue
            else ((contrasts[0] @ eigenvectors) ** 2 / eigenvalues).sum()
        )

    def run_wald_test(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("replicate", "ascending"), (level, "ascending")],
            null_placement="at_start",
        )
        replicate_idx, level_idx = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            for name in ("replicate", level)
        )
        matrix = np.full((replicate_idx.max() + 1, level_idx.max() + 1), np.nan)
        matrix[replicate_idx, level_idx] = table["estimate"].to_numpy()
        n = table["n"].filter(replicate_idx == 0).to_numpy().sum()
        result = {
            "n": [n],
            "dof": [level_idx.max()],
            "chi2": pa.array([compute_wald_statistic(matrix)], pa.float64()),
        }
        return pa.table({name: table[name][:1] for name in by} | result)

    schema = StructType(
        [
            *estimates.select(*by).schema,
            *StructType.fromDDL("n bigint, dof int, chi2 double"),
        ]
    )
    tests = (
        estimates.select(*by, level, "replicate", "n", "estimate")
        .groupBy(*by)
        .applyInArrow(run_wald_test, schema)
    )
    return tests.withColumns(
        {
            "chi2": snap_to_zero("chi2"),
            "p_value": snap_to_zero(chi_squared_tail("chi2", F.col("dof"))),
        }
    )
