"""Jobs for the household energy survey, its raw files and its published summary."""

from weighbridge.plans.households.deliveries import (
    file_column_catalog,
    household_file_load,
    household_release_upsert,
    replicate_weight_extract,
)
from weighbridge.plans.households.file_estimates import household_file_estimates
from weighbridge.plans.households.internet import (
    household_weighted_balance,
    internet_gap_by_division,
    internet_gap_small_area,
    internet_summary_checks,
    internet_summary_reshape,
)
from weighbridge.plans.households.temperatures import (
    household_core_clean,
    unheated_missing_counts,
    winter_setback_by_region,
    winter_temps_by_region,
    winter_temps_by_type_region,
)

__all__ = [
    "file_column_catalog",
    "household_core_clean",
    "household_file_estimates",
    "household_file_load",
    "household_release_upsert",
    "household_weighted_balance",
    "internet_gap_by_division",
    "internet_gap_small_area",
    "internet_summary_checks",
    "internet_summary_reshape",
    "replicate_weight_extract",
    "unheated_missing_counts",
    "winter_setback_by_region",
    "winter_temps_by_region",
    "winter_temps_by_type_region",
]
