"""Jobs for the two home survey years, whose replicate weights are stored in long format."""

from weighbridge.plans.homes.weights import (
    home_replicates_wide,
    home_weight_raking,
    raked_tv_count,
    replicate_weight_audit,
)

__all__ = [
    "home_replicates_wide",
    "home_weight_raking",
    "raked_tv_count",
    "replicate_weight_audit",
]
