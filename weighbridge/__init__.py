"""Survey statistics and table analytics on Spark.

The most commonly used operators are re-exported here. ``weighbridge.plans`` and
``weighbridge.streaming`` contain the batch and streaming jobs built from them.
"""

from weighbridge.operators.balance import balance_table
from weighbridge.operators.calibration import rake, trim_weights
from weighbridge.operators.contingency import chi_squared_tests
from weighbridge.operators.design import LongReplicates, WideReplicates
from weighbridge.operators.estimation import (
    period_change,
    replicate_errors,
    survey_estimate,
    with_interval,
)
from weighbridge.operators.weighted import weighted_means
from weighbridge.session import get_session

__all__ = [
    "LongReplicates",
    "WideReplicates",
    "balance_table",
    "chi_squared_tests",
    "get_session",
    "period_change",
    "rake",
    "replicate_errors",
    "survey_estimate",
    "trim_weights",
    "weighted_means",
    "with_interval",
]
