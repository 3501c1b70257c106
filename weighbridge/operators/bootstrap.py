"""Bootstrap standard errors for data without replicate weights."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, sql_array
from weighbridge.operators.estimation import with_interval

# Poisson(1) CDF scaled to the signed 64-bit range: a hash exceeds the k-th bound with probability P(X > k).
_POISSON_BOUNDS = [
    int((p - 0.5) * 2**64)
    for p in accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
]

# Number of resamples aggregated per hash-table lookup.
_BLOCK_SIZE = 8


def bootstrap_mean(
    df: DataFrame,
    key: str,
    value: str,
    resamples: int = 400,
    *,
    seed: int = 0,
    confidence: float = 0.95,
) -> DataFrame:
    """Return one row with ``n``, the exact mean ``est`` of ``value``, and its bootstrap ``se``, ``lwr`` and ``upr``.

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row's draw count is independent,
    so all resamples are aggregated in one pass. The counts are derived from a hash of ``key``,
    which makes them deterministic across runs and task retries.
    """
    if resamples < 2:
        raise ValueError("a standard deviation needs at least two resamples")
    count_exprs = [
        "CASE "
        + " ".join(
            f"WHEN _u{i} < {bound}L THEN {k}D"
            for k, bound in enumerate(_POISSON_BOUNDS)
        )
        + f" ELSE {len(_POISSON_BOUNDS)}D END AS _k{i}"
        for i in range(_BLOCK_SIZE)
    ]
    means_sql = sql_array(
        f"try_divide(sum(_k{i} * _value), sum(_k{i}))" for i in range(_BLOCK_SIZE)
    )
    summary = (
        df.dropna(subset=[value])
        .selectExpr(
            f"xxhash64({int(seed)}, {quoted(key)}) AS _unit",
            f"double({quoted(value)}) AS _value",
        )
        .selectExpr(
            "*", f"explode(sequence(0, {resamples - 1}, {_BLOCK_SIZE})) AS _first"
        )
        .selectExpr(
            "_first",
            "_value",
            *(f"xxhash64(_unit, _first + {i}) AS _u{i}" for i in range(_BLOCK_SIZE)),
        )
        .selectExpr("_first", "_value", *count_exprs)
        .groupBy("_first")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("avg(_value) AS est"),
            F.expr(f"{means_sql} AS _means"),
        )
        .selectExpr("*", "posexplode(_means) AS (_slot, _mean)")
        .filter(f"_first + _slot < {resamples}")
        .selectExpr(
            "coalesce(max(n), 0) AS n",
            "max(est) AS est",
            "if(max(n) > 1, stddev_samp(_mean), NULL) AS se",
        )
    )
    return with_interval(summary, confidence)
