"""Jobs for the trunk growth time series."""

from weighbridge.plans.trees.annual import tree_annual_growth_report
from weighbridge.plans.trees.growth import (
    tree_final_size_forecast,
    tree_growth_bootstrap,
    tree_growth_chart_approx,
    tree_growth_curve,
    tree_growth_rate_by_age,
    tree_lifetime_growth,
)
from weighbridge.plans.trees.readings import (
    tree_age_zscores,
    tree_final_readings,
    tree_growth_steps,
    tree_metric_units,
    tree_reading_counts,
    tree_size_zscores_by_age,
)

__all__ = [
    "tree_age_zscores",
    "tree_annual_growth_report",
    "tree_final_readings",
    "tree_final_size_forecast",
    "tree_growth_bootstrap",
    "tree_growth_chart_approx",
    "tree_growth_curve",
    "tree_growth_rate_by_age",
    "tree_growth_steps",
    "tree_lifetime_growth",
    "tree_metric_units",
    "tree_reading_counts",
    "tree_size_zscores_by_age",
]
