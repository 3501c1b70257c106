"""Survey weight calibration: trimming extreme weights and raking to known totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_double
from weighbridge.operators.joins import lookup_join
from weighbridge.operators.ordered import with_running_totals
from weighbridge.session import get_max_task_rows
from weighbridge.workspace import SizeEstimate, measure, store


def trim_weights(
    df: DataFrame, weight: str, by: Sequence[str], cap_ratio: float
) -> DataFrame:
    """Add ``cap`` (``cap_ratio`` times the group's mean weight) and ``trimmed_wt``. Weights must be positive.

    Repeatedly capping weights and redistributing the excess converges to ``min(cap, k * weight)``, where
    the factor ``k`` preserves the group total. It can be computed without iterating: capping only the
    weights above a threshold requires the factor ``(total - cap * count above) / weight at or below``,
    and ``k`` is the maximum over all thresholds.
    """
    if cap_ratio < 1:
        raise ValueError("a cap below the mean weight cannot keep the total")
    histogram = df.groupBy(*by, weight).agg(
        F.count("*").alias("_n"), F.sum(weight).alias("_mass")
    )
    factors = (
        with_running_totals(histogram, by, [weight], ["_n", "_mass"])
        .withColumn(
            "cap", F.expr(f"{sql_double(cap_ratio)} * (_mass_in_all / _n_in_all)")
        )
        .groupBy(*by)
        .agg(
            F.expr("max(cap) AS cap"),
            F.expr(
                f"if(bool_or({quoted(weight)} > cap),"
                " max((_mass_in_all - cap * (_n_in_all - _n_so_far)) / _mass_so_far), 1D) AS _factor"
            ),
        )
    )
    trimmed = F.least("cap", F.col("_factor") * F.col(weight))
    return (
        lookup_join(df, factors, by).withColumn("trimmed_wt", trimmed).drop("_factor")
    )


def rake(
    cells: DataFrame,
    weight: str,
    targets: Mapping[str, DataFrame],
    sweeps: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``factor``, the multiplier for each cell's ``weight`` from iterative proportional fitting.

    Records with the same level in every margin share a factor, so raking runs on aggregated ``cells``.
    ``targets`` maps each margin column to a DataFrame with that column and its ``target``. Each sweep
    scales the margins in the given order. Levels with no target or zero total weight are not adjusted,
    and null weights are treated as zero. Each ``by`` group, such as a replicate, is raked independently.
    Each cell's targets are returned as ``<margin>_target`` so that callers can check convergence.
    """
    output_columns = [*cells.columns, *(f"{margin}_target" for margin in targets)]
    margins = list(targets)
    for margin, margin_targets in targets.items():
        cells = cells.join(
            margin_targets.select(margin, F.col("target").alias(f"{margin}_target")),
            margin,
            "left",
        )
    cells, n_cells, _ = measure(cells)
    max_task_rows = get_max_task_rows(cells.sparkSession)
    groups_fit_in_task = (
        n_cells <= max_task_rows
        or cells.groupBy(*by).count().filter(F.col("count") > max_task_rows).isEmpty()
    )
    rake_fn = _rake_in_tasks if groups_fit_in_task else _rake_by_shuffles
    return rake_fn(cells, weight, margins, sweeps, by).select(*output_columns, "factor")


def _rake_in_tasks(
    cells: DataFrame,
    weight: str,
    margins: Sequence[str],
    sweeps: int,
    by: Sequence[str],
) -> DataFrame:
    """Run all sweeps for each group in memory. Every group must be small enough to fit in a single task."""

    def rake_group(group: pa.Table) -> pa.Table:
        weights = group[weight].fill_null(0).to_numpy()
        factor = np.ones(group.num_rows)
        levels = [
            group[m].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for m in margins
        ]
        targets = [group[f"{m}_target"].to_numpy() for m in margins]
        for _ in range(sweeps):
            for level, target in zip(levels, targets):
                total = np.bincount(level, weights * factor)[level]
                factor *= np.divide(
                    target,
                    total,
                    out=np.ones_like(factor),
                    where=~np.isnan(target) & (total != 0),
                )
        return group.append_column("factor", pa.array(factor))

    return cells.groupBy(*by).applyInArrow(
        rake_group, cells.withColumn("factor", F.expr("double(NULL)")).schema
    )


def _rake_by_shuffles(
    cells: DataFrame,
    weight: str,
    margins: Sequence[str],
    sweeps: int,
    by: Sequence[str],
) -> DataFrame:
    """Rake groups of any size. Each step updates one margin's factor table and leaves the cells unchanged."""
    factors: dict[str, SizeEstimate] = {}

    def apply_factors(selected_margins: Iterable[str]) -> DataFrame:
        scaled = cells.withColumn("factor", F.lit(1.0))
        for margin in selected_margins:
            joined = lookup_join(
                scaled, factors[margin], [*by, margin], spread_by=margins
            )
            scaled = joined.withColumn("factor", F.expr("factor * _own")).drop("_own")
        return scaled

    for margin in list(margins) * sweeps:
        partially_scaled = apply_factors(other for other in factors if other != margin)
        levels = partially_scaled.selectExpr(
            *map(quoted, [*by, margin]),
            f"{quoted(weight)} * factor AS _mass",
            f"{quoted(margin + '_target')} AS _target",
            "double(NULL) AS _own",
        )
        if margin in factors:
            levels = levels.unionByName(factors[margin].df, allowMissingColumns=True)
        current_factor = "coalesce(max(_own), 1D)"
        updated_factor = F.expr(
            f"{current_factor} * coalesce(try_divide(max(_target), {current_factor} * sum(_mass)), 1D) AS _own"
        )
        factors[margin] = measure(
            levels.groupBy(*by, margin).agg(updated_factor), keep=store
        )
    return apply_factors(factors)
