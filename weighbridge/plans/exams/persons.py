"""Examined health survey respondents, joined to their dental exams and recoded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.numeric import floor_div
from weighbridge.functions.text import label
from weighbridge.operators.reshape import pivot_counts
from weighbridge.sources.schemas import DENTAL_EXAMS, RESPONDENTS
from weighbridge.sources.tables import read_table

IS_EXAMINED = "ridstatr = 2"
IS_UNDER_20 = "ridageyr < 20"
HAS_COLLEGE = "coalesce(dmdeduc2 IN (4, 5), false)"
IS_COMPLETE = "ohddests <=> 1"

# Labels of the analysis variables, in display order.
AGE_GROUPS = {True: "<20", False: "20+"}
GENDERS = {2: "Female", 1: "Male"}
EDUCATIONS = {True: "College Graduate/Some College", False: "No College/Age <20"}
OUTCOMES = {True: "complete", False: "missing"}

# Education code for respondents too young to be asked.
NOT_ASKED = 10


def read_examined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per examined respondent, with ``ohddests`` and the shared analysis flags.

    ``under_20`` and ``female`` are null if unknown; ``college`` and ``complete`` are never null.
    Exams are deduplicated before the join to avoid duplicate respondents and skew. The exam table is
    as large as the respondent table, so it is never broadcast; the sort-merge join reuses its partitioning.
    """
    exams = (
        read_table(spark, data_dir, DENTAL_EXAMS)
        .groupBy("seqn")
        .agg(F.max("ohddests").alias("ohddests"))
    )
    return (
        read_table(spark, data_dir, RESPONDENTS)
        .filter(IS_EXAMINED)
        .join(exams.hint("merge"), "seqn", "left")
        .selectExpr(
            "*",
            f"{IS_UNDER_20} AS under_20",
            "if(riagendr IN (1, 2), riagendr = 2, NULL) AS female",
            f"{HAS_COLLEGE} AS college",
            f"{IS_COMPLETE} AS complete",
        )
    )


def cohort() -> Column:
    """Derive the cohort from ``seqn``. IDs are sequential, so each block of 10,000 is a cohort."""
    return floor_div("seqn", 10_000).alias("cohort")


def exam_cohort_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled analysis dataset for the balance table."""
    return read_examined(spark, data_dir).select(
        F.expr("seqn AS id"),
        cohort(),
        label("riagendr", GENDERS).alias("gender"),
        F.expr("ridageyr AS age"),
        label("under_20", AGE_GROUPS).alias("under_20"),
        F.expr(f"coalesce(dmdeduc2, if(under_20, {NOT_ASKED}, NULL)) AS education"),
        label("college", EDUCATIONS).alias("college"),
        F.expr("ohddests AS ohx_status"),
        label("complete", OUTCOMES).alias("ohx"),
    )


def exam_flags_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric analysis flags, coding unknown education and missing exams as 0."""
    return read_examined(spark, data_dir).selectExpr(
        "seqn AS id",
        "riagendr AS gender",
        "ridageyr AS age",
        "int(under_20) AS under_20",
        "int(college) AS college",
        "coalesce(ohddests, 0) AS ohx_status",
        "if(complete, 'complete', 'incomplete') AS ohx",
    )


def exam_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examined respondents by age group, gender and education, pivoted on dental exam status."""
    status_columns = {status: f"status_{status}" for status in range(4)}
    respondents = exam_flags_recode(spark, data_dir)
    return pivot_counts(
        respondents,
        ["under_20", "gender", "college"],
        "ohx_status",
        status_columns,
        other="status_other",
    )
