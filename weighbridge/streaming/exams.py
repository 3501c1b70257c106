"""Streaming exam completion counts from independently arriving respondent and exam records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.plans.exams.persons import (
    HAS_COLLEGE,
    IS_COMPLETE,
    IS_EXAMINED,
    IS_UNDER_20,
)
from weighbridge.sources.keyed import BatchLog, KeyedTable
from weighbridge.sources.schemas import DENTAL_EXAMS, RESPONDENTS
from weighbridge.streaming.runner import CATCH_UP, Feed, Pace, get_state_store_conf, run

_GROUP_KEYS = ("under_20", "college")
_COUNTS_SCHEMA = (
    "under_20 boolean, college boolean, n_complete bigint, n_missing bigint"
)


def stream_exam_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the ``exam_completion`` counts, marking a respondent complete when their exam arrives.

    The two records can arrive in either order with unbounded delay, so there is no watermark. A few
    bytes of state per respondent track when each was seen. Each micro-batch adds only its deltas
    to the stored counts.
    """
    table = KeyedTable(
        BatchLog(spark, output_dir, "exam_completion"),
        _GROUP_KEYS,
        _COUNTS_SCHEMA,
        n_parts=1,
    )
    source = Feed(spark, data_dir, pace)
    respondents = (
        source.read(RESPONDENTS)
        .filter(IS_EXAMINED)
        .selectExpr(
            "seqn",
            f"{IS_UNDER_20} AS under_20",
            f"{HAS_COLLEGE} AS college",
            "current_timestamp() AS listed",
        )
    )
    exams = (
        source.read(DENTAL_EXAMS)
        .filter(IS_COMPLETE)
        .selectExpr("seqn", "current_timestamp() AS examined")
    )
    # current_timestamp() is the micro-batch timestamp, which is preserved on replay.
    deltas = (
        respondents.unionByName(exams, allowMissingColumns=True)
        .groupBy("seqn")
        .agg(
            *(F.max(name).alias(name) for name in (*_GROUP_KEYS, "listed")),
            F.expr("min(examined) AS first_examined"),
            F.expr("max(examined) AS last_examined"),
        )
        .filter("listed IS NOT NULL")
        .selectExpr(
            *_GROUP_KEYS,
            "listed = current_timestamp() AS new_person",
            "first_examined = last_examined AND last_examined = current_timestamp() AS new_exam",
            "bigint(first_examined IS NOT NULL AND (new_person OR new_exam)) AS n_complete",
            "bigint(new_person) - n_complete AS n_missing",
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(_sum_counts(batch_df), batch_id, combine=_sum_counts)

    run(
        deltas,
        "update",
        upsert_batch,
        table.log.output,
        source,
        get_state_store_conf(spark),
    )
    return table.read().selectExpr(
        "*", "100D * n_complete / (n_complete + n_missing) AS pct_complete"
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_complete", "n_missing"))
    )
