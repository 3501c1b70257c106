"""Jobs for the health survey and its dental exams."""

from weighbridge.plans.exams.balance import (
    exam_balance_by_cohort,
    exam_balance_table,
    exam_balance_tests,
    exam_completion_model,
    exam_education_association,
    exam_nonresponse_weights,
    exam_standardized_differences,
)
from weighbridge.plans.exams.persons import (
    exam_cohort_recode,
    exam_flags_recode,
    exam_status_crosstab,
)

__all__ = [
    "exam_balance_by_cohort",
    "exam_balance_table",
    "exam_balance_tests",
    "exam_cohort_recode",
    "exam_completion_model",
    "exam_education_association",
    "exam_flags_recode",
    "exam_nonresponse_weights",
    "exam_standardized_differences",
    "exam_status_crosstab",
]
