"""Covariate balance checks and nonresponse weighting for dental exam completion."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.text import label
from weighbridge.operators.balance import balance_table, standardized_differences
from weighbridge.operators.contingency import build_contingency_table, two_by_two_tests
from weighbridge.operators.logistic import LogisticFit, fit_logistic
from weighbridge.plans.exams.persons import (
    AGE_GROUPS,
    EDUCATIONS,
    GENDERS,
    OUTCOMES,
    cohort,
    exam_cohort_recode,
    read_examined,
)
from weighbridge.sources.outputs import create_small_df, write_summary
from weighbridge.workspace import checkpoint

BALANCE_VARIABLES = ("under_20", "gender", "college")
BLOCK_TITLES = {"under_20": "Age Group", "gender": "Gender", "college": "Education"}
MODEL_TERMS = ("under_20", "female", "college")
LEVEL_ORDER = {
    "under_20": list(AGE_GROUPS.values()),
    "gender": list(GENDERS.values()),
    "college": list(EDUCATIONS.values()),
    "ohx": list(OUTCOMES.values()),
}


def exam_balance_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: Sequence[str] = BALANCE_VARIABLES,
    column: str = "ohx",
    titles: Mapping[str, str] = BLOCK_TITLES,
) -> DataFrame:
    """Build a formatted table of exam completion by age group, gender and education, with a p-value per variable.

    ``rows`` and ``column`` may be any variables in the analysis dataset. Writes ``balance_table``,
    labelling each block with its entry in ``titles`` and falling back to the variable name.
    """
    table = checkpoint(
        balance_table(exam_cohort_recode(spark, data_dir), rows, column, LEVEL_ORDER)
    )
    labelled = table.select(F.coalesce(label("var", titles), "var").alias("block"), "*")
    write_summary(labelled, output_dir, "balance_table")
    return table


def _read_balance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_examined(spark, data_dir)
        .select("*", cohort())
        .withColumnRenamed("female", "gender")
    )


def exam_balance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 2x2 chi-squared tests of completion against each balance variable, with and without Yates' correction."""
    return two_by_two_tests(
        _read_balance_flags(spark, data_dir), BALANCE_VARIABLES, "complete"
    ).drop("n_true")


def exam_balance_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Yates-corrected balance tests within each cohort to detect differential nonresponse."""
    tests = two_by_two_tests(
        _read_balance_flags(spark, data_dir),
        BALANCE_VARIABLES,
        "complete",
        by=["cohort"],
    )
    return tests.selectExpr(
        "cohort", "var", "n", "n_true AS n_complete", "chi2_yates AS chi2", "p_value"
    )


def exam_standardized_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standardized mean differences between participants with and without a complete exam.

    In large samples even trivial differences are statistically significant. An absolute
    standardized difference above about 0.1 indicates that weighting is needed.
    """
    persons = read_examined(spark, data_dir).withColumnRenamed("ridageyr", "age")
    differences = standardized_differences(persons, ["age", *MODEL_TERMS], "complete")
    return differences.toDF(
        "var", "n_complete", "n_missing", "mean_complete", "mean_missing", "std_diff"
    )


def exam_education_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate education level by exam status, with observed and expected counts and an independence test."""
    persons = read_examined(spark, data_dir).filter("dmdeduc2 IS NOT NULL")
    recoded = persons.selectExpr(
        "dmdeduc2 AS education", "coalesce(ohddests, 0) AS ohx_status"
    )
    return build_contingency_table(recoded, "education", "ohx_status")


def exam_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted odds ratios for exam completion, or nulls if the model has no unique finite solution."""
    fit = fit_logistic(read_examined(spark, data_dir), "complete", MODEL_TERMS)
    rows = []
    for i, term in enumerate(["intercept", *MODEL_TERMS]):
        term_stats = (
            [None] * 3
            if fit.coef is None
            else [fit.coef[i], fit.se[i], math.exp(fit.coef[i])]
        )
        rows.append((term, fit.trials.sum(), *term_stats))
    return create_small_df(
        spark, rows, "term string, n bigint, coef double, se double, odds_ratio double"
    )


def exam_nonresponse_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute inverse propensity weights so that completed exams represent all participants.

    Writes ``nonresponse_balance`` with each term's share among all participants and among
    those with a complete exam, before and after weighting.
    """
    persons = read_examined(spark, data_dir).dropna(subset=list(MODEL_TERMS))
    fit = fit_logistic(persons, "complete", MODEL_TERMS)
    write_summary(_compute_term_shares(spark, fit), output_dir, "nonresponse_balance")
    return persons.select(
        "seqn", "complete", fit.probability().alias("propensity")
    ).selectExpr("*", "if(complete, 1 / propensity, 0D) AS adjusted_wt")


def _compute_term_shares(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    weighted_successes = fit.successes / (fit.fitted + (fit.successes == 0))
    population_counts = (fit.trials, fit.successes, weighted_successes)
    rows = [
        (
            term,
            *(
                counts @ has_term / counts.sum() if counts.any() else None
                for counts in population_counts
            ),
        )
        for term, has_term in zip(fit.terms, fit.x.T[1:])
    ]
    return create_small_df(
        spark,
        rows,
        "term string, share_all double, share_complete double, share_weighted double",
    )
