"""Label lookups and string formatting for display tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column

MISSING_TEXT = "NA"


def label(code: Column | str, labels: Mapping[object, str]) -> Column:
    """Look up a code's label in a small mapping. Return null for a null or unmapped code."""
    if not labels:
        return F.lit(None).cast("string")
    lookup = F.create_map(*(F.lit(item) for pair in labels.items() for item in pair))
    return F.try_element_at(lookup, as_column(code))


def format_decimal(value: Column | str, decimals: int) -> Column:
    """Format a number to ``decimals`` places, padded to at least four characters. Return ``NA`` for null.

    Rounds half to even, like C's ``printf``; ``format_string`` would round half up.
    """
    formatted = F.call_function(
        "format_number", as_column(value), F.lit(f"{0:.{decimals}f}")
    )
    return F.when(formatted.isNotNull(), F.format_string("%4s", formatted)).otherwise(
        MISSING_TEXT
    )


def format_interval(
    decimals: int, est: str = "est", lwr: str = "lwr", upr: str = "upr"
) -> Column:
    """Format an estimate with its bounds, e.g. ``0.40 (0.07, 0.73)``."""
    return F.format_string(
        "%s (%s, %s)", *(format_decimal(name, decimals) for name in (est, lwr, upr))
    )


def format_percent_count(count: Column, total: Column, max_count: Column) -> Column:
    """Format as ``87.5 (1,400)``, padding the count to the width of ``max_count``. Return null for a count of 0."""
    padded = F.lpad(
        F.format_number(count, 0), F.length(F.format_number(max_count, 0)), " "
    )
    return F.when(
        count > 0,
        F.format_string("%s (%s)", format_decimal(100.0 * count / total, 1), padded),
    )


def format_p_value(p: Column | str, threshold: float = 0.001) -> Column:
    """Format a p-value, e.g. ``p < 0.001`` or ``p = 0.042``. Return null if ``p`` is null."""
    p = as_column(p)
    return F.when(p < threshold, f"p < {threshold:g}").when(
        p.isNotNull(), F.format_string("p = %.3f", p)
    )


def format_long_date(date: Column | str) -> Column:
    """A date like ``March 05, 2021``."""
    return F.date_format(date, "MMMM dd, yyyy")
