"""Jobs for the commercial building survey and its codebook."""

from weighbridge.plans.buildings.records import (
    building_clean_cache,
    building_code_audit,
    building_replicates_long,
    buildings_labelled,
    codebook_levels,
)
from weighbridge.plans.buildings.reports import (
    building_division_shares,
    building_hours_class_table,
    building_hours_report,
    building_replicate_means,
    building_use_report,
    building_use_table,
)
from weighbridge.plans.buildings.studies import (
    building_activity_contrasts,
    building_activity_ranking,
    building_area_quantiles_approx,
    building_basis_gap,
    building_division_tests,
    building_hours_effects,
    building_hours_imputation,
    building_hours_median,
    building_hours_regression,
    building_imputation_effect,
    building_stock_totals,
    building_use_margins,
    building_use_reliability,
    building_weight_trimming,
)

__all__ = [
    "building_activity_contrasts",
    "building_activity_ranking",
    "building_area_quantiles_approx",
    "building_basis_gap",
    "building_clean_cache",
    "building_code_audit",
    "building_division_shares",
    "building_division_tests",
    "building_hours_class_table",
    "building_hours_effects",
    "building_hours_imputation",
    "building_hours_median",
    "building_hours_regression",
    "building_hours_report",
    "building_imputation_effect",
    "building_replicate_means",
    "building_replicates_long",
    "building_stock_totals",
    "building_use_margins",
    "building_use_reliability",
    "building_use_report",
    "building_use_table",
    "building_weight_trimming",
    "buildings_labelled",
    "codebook_levels",
]
