"""Null-propagating arithmetic.

Spark's ``sum``, ``greatest`` and ``least`` ignore nulls, which silently biases a weighted
mean or turns an unknown bound into 0. These functions propagate nulls instead.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column

# Absolute values below this are treated as floating-point rounding error.
EPSILON = 1e-9


def strict_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum over a group or window, returning null if any value is null."""
    aggs = [F.sum(value), F.bool_and(F.isnotnull(value))]
    total, all_non_null = aggs if window is None else [agg.over(window) for agg in aggs]
    return F.when(all_non_null, total)


def snap_to_zero(value: Column | str, tolerance: Column | float = EPSILON) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with exactly 0."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))


def clip_lower(value: Column, low: Column | float) -> Column:
    return F.when(value < low, low).otherwise(value)


def clip_upper(value: Column, high: Column | float) -> Column:
    return F.when(value > high, high).otherwise(value)


def null_if_negative(value: Column | str) -> Column:
    """Replace negative survey codes (not applicable, refused, unknown) with null."""
    value = as_column(value)
    return F.when(value >= 0, value)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity. Exact for all 64-bit values."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )
