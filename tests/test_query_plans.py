"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from weighbridge.plans import buildings, exams, homes, households, trees


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job) -> str:
        job(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        buildings.building_activity_contrasts,
        buildings.building_division_shares,
        buildings.building_imputation_effect,
        buildings.building_stock_totals,
        buildings.building_use_margins,
        households.internet_gap_by_division,
        households.winter_setback_by_region,
    ],
    ids=lambda job: job.__name__,
)
def test_wide_weights_are_scanned_once_and_aggregated_before_any_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        count_plan_nodes(plan, "Scan") == 1
        and "Join" not in plan
        and "Python" not in plan
    )
    assert plan.index(") HashAggregate") < plan.index(") Exchange")


@pytest.mark.parametrize(
    "job",
    [
        buildings.buildings_labelled,
        buildings.building_hours_imputation,
        buildings.building_replicates_long,
        buildings.building_weight_trimming,
        homes.home_weight_raking,
        households.internet_summary_checks,
        households.replicate_weight_extract,
        trees.tree_final_readings,
        trees.tree_size_zscores_by_age,
    ],
    ids=lambda job: job.__name__,
)
def test_no_shuffle_when_lookup_tables_are_small(plan_of, job):
    assert count_plan_nodes(plan_of(job), "Exchange") == 0


def test_global_zscore_uses_no_window_or_join(plan_of):
    assert not re.search("Window|Join|Cartesian", plan_of(trees.tree_age_zscores))


def test_all_balance_variables_share_one_scan_of_each_table(plan_of):
    assert count_plan_nodes(plan_of(exams.exam_balance_by_cohort), "Scan") == 2
