"""Distributions and standard errors."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from weighbridge.functions.names import as_column


def critical_value(confidence: float) -> float:
    """Return the critical z-value for a two-sided normal confidence interval."""
    if not 0 < confidence < 1:
        raise ValueError(
            f"confidence must lie strictly between 0 and 1, not {confidence}"
        )
    return NormalDist().inv_cdf(0.5 + confidence / 2)


def standard_error(value: Column | str) -> Column:
    """Return the standard error of a group's unweighted mean, or null for fewer than two values."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))


def chi_squared_tail(statistic: Column | str, dof: Column | str) -> Column:
    """Return the upper tail probability of the chi-squared distribution, or null if either input is null.

    Spark SQL has no incomplete gamma function, so this calls Apache Commons Math, which ships
    with Spark. Any number of tests can then run on the executors without a Python UDF.
    """
    statistic = as_column(statistic)
    dof = as_column(dof)
    gamma = F.lit("org.apache.commons.math3.special.Gamma")
    tail = F.java_method(gamma, F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0)
    return F.when((statistic >= 0) & (dof > 0), tail.cast("double"))
