"""Cross-fitted regression imputation.

The model has an intercept per group and ridge slopes shared by all groups. Records are hashed
into folds, and each is predicted by a model trained on the other folds. This prevents target
leakage, so the error on known values is a true out-of-fold error. All folds are fitted from a
single aggregation of cross products.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_array, sql_double
from weighbridge.operators.joins import lookup_join
from weighbridge.workspace import checkpoint

N_FOLDS = 10

# Ridge penalty, as an equivalent number of records; features should have roughly unit scale.
RIDGE_PENALTY = 10.0


@dataclass(frozen=True)
class _FoldModel:
    slopes: np.ndarray
    level: float
    mean: float
    shrinkage: float


def cross_fitted_predictions(
    df: DataFrame, key: str, target: str, group: str, features: Mapping[str, Column]
) -> DataFrame:
    """Add the out-of-fold prediction ``predicted`` and the out-of-fold baseline ``group_mean``.

    The model is trained on records with a non-null ``target``. Each feature gets a missing-value
    indicator with its own slope, and unseen groups use the global intercept. Both columns are
    null if there are no training records.
    """
    terms = {}
    for name, feature in features.items():
        terms |= {
            f"_{name}": F.coalesce(feature, F.lit(0.0)),
            f"_no_{name}": feature.isNull().cast("double"),
        }
    records = df.withColumns(
        {"_fold": F.expr(f"int(pmod(xxhash64({quoted(key)}), {N_FOLDS}))"), **terms}
    )
    training_stats = checkpoint(
        _training_sums(records, group, [*terms, quoted(target)])
    )
    models = {
        row["_fold"]: _fit_fold_model(row, len(terms))
        for row in _pooled_sums(training_stats, len(terms) + 1).collect()
    }

    def build_fold_lookup(get_param) -> str:
        literals = (
            sql_double(get_param(models[fold])) if fold in models else "double(NULL)"
            for fold in range(N_FOLDS)
        )
        return f"{sql_array(literals)}[_fold]"

    slopes = [
        build_fold_lookup(lambda model, i=i: model.slopes[i]) for i in range(len(terms))
    ]
    global_intercept = build_fold_lookup(lambda model: model.level)
    shrinkage = build_fold_lookup(lambda model: model.shrinkage)
    residual_sum = f"_sums[{len(terms)}]" + "".join(
        f" - {slope} * _sums[{i}]" for i, slope in enumerate(slopes)
    )
    group_intercepts = training_stats.selectExpr(
        "_fold",
        quoted(group),
        f"({residual_sum} + {shrinkage} * {global_intercept}) / (_n + {shrinkage}) AS _level",
        f"_sums[{len(terms)}] / _n AS _mean",
    )
    predicted = f"coalesce(_level, {global_intercept})" + "".join(
        f" + {slope} * {term}" for slope, term in zip(slopes, terms)
    )
    return lookup_join(
        records, group_intercepts, ["_fold", group], spread_by=[key]
    ).selectExpr(
        *map(quoted, df.columns),
        f"{predicted} AS predicted",
        f"coalesce(_mean, {build_fold_lookup(lambda model: model.mean)}) AS group_mean",
    )


def _training_sums(records: DataFrame, group: str, variables: list[str]) -> DataFrame:
    """Compute the count, sums and cross products per group over all folds except ``_fold``.

    The target must be the last entry in ``variables``.
    """
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(variables, 2)]
    array_exprs = {"_sums": variables, "_products": products}
    return (
        records.filter(f"{variables[-1]} IS NOT NULL")
        .groupBy(F.col("_fold").alias("_own_fold"), group)
        .agg(
            F.expr("count(1) AS _n"),
            *(
                F.expr(sql_array(f"sum({expr})" for expr in exprs)).alias(name)
                for name, exprs in array_exprs.items()
            ),
        )
        .withColumn(
            "_fold",
            F.expr(f"explode(array_remove(sequence(0, {N_FOLDS - 1}), _own_fold))"),
        )
        .groupBy("_fold", group)
        .agg(
            F.expr("sum(_n) AS _n"),
            *(
                _sum_elementwise(name, len(exprs))
                for name, exprs in array_exprs.items()
            ),
        )
    )


def _pooled_sums(training_stats: DataFrame, n_variables: int) -> DataFrame:
    """Pool the training sums into one row per fold, including the between-group cross products."""
    pairs = list(combinations_with_replacement(range(n_variables), 2))
    return training_stats.groupBy("_fold").agg(
        F.expr("sum(_n) AS _n"),
        F.expr("count(1) AS _groups"),
        _sum_elementwise("_sums", n_variables),
        _sum_elementwise("_products", len(pairs)),
        F.expr(sql_array(f"sum(_sums[{i}] * _sums[{j}] / _n)" for i, j in pairs)).alias(
            "_between"
        ),
    )


def _sum_elementwise(name: str, length: int) -> Column:
    return F.expr(sql_array(f"sum({name}[{i}])" for i in range(length))).alias(name)


def _fit_fold_model(pooled: Row, n_terms: int) -> _FoldModel:
    n = pooled["_n"]
    n_groups = pooled["_groups"]
    means = np.array(pooled["_sums"]) / pooled["_n"]
    within_scatter = np.zeros((n_terms + 1, n_terms + 1))
    within_scatter[np.triu_indices(n_terms + 1)] = np.subtract(
        pooled["_products"], pooled["_between"]
    )
    within_scatter += np.triu(within_scatter, 1).T
    slopes = np.linalg.solve(
        within_scatter[:-1, :-1] + RIDGE_PENALTY * np.eye(n_terms),
        within_scatter[:-1, -1],
    )
    # Group intercepts shrink towards the global intercept by the ratio of within- to between-group variance.
    within_variance = max(within_scatter[-1, -1], 0.0) / max(n - n_groups, 1)
    between_variance = max(pooled["_between"][-1] / n - means[-1] ** 2, 1e-12)
    return _FoldModel(
        slopes,
        means[-1] - means[:-1] @ slopes,
        means[-1],
        within_variance / between_variance,
    )
