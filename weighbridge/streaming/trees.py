"""Streaming aggregations over late, out-of-order and duplicate tree trunk readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.numeric import snap_to_zero
from weighbridge.plans.trees.readings import HAS_REQUIRED_FIELDS, SERIES_TABLE
from weighbridge.sources.keyed import BatchLog, KeyedTable
from weighbridge.sources.schemas import TREE_READINGS
from weighbridge.streaming.runner import (
    CATCH_UP,
    Feed,
    Pace,
    deduplicate_stream,
    get_state_store_conf,
    run,
)

_LATEST_READING_SCHEMA = (
    "tree string, n bigint, reading_id bigint, age double, circumference double, new_growth double, elapsed double,"
    " last_two array<struct<age: double, reading_id: bigint, circumference: double>>"
)
_MONTHLY_STATS_SCHEMA = (
    "month_start date, n bigint, mean_mm double, se double, squares double"
)


def stream_tree_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``tree_latest``: each tree's reading count, latest reading and latest growth increment.

    Each stored row includes the tree's two latest readings, which is enough to merge in a late
    reading, so the table is the only state. A micro-batch reads only the table pages that contain
    its trees, and writes only those trees.
    """
    table = KeyedTable(
        BatchLog(spark, output_dir, "tree_latest"), ["tree"], _LATEST_READING_SCHEMA
    )
    source = Feed(spark, data_dir, pace)
    readings = source.read(SERIES_TABLE).filter(HAS_REQUIRED_FIELDS)
    run(
        readings,
        "append",
        lambda batch_df, batch_id: table.upsert(
            _summarise_readings(batch_df), batch_id, _merge_summaries
        ),
        table.log.output,
        source,
    )
    return table.read().drop("last_two")


def _summarise_readings(readings: DataFrame) -> DataFrame:
    # Spark also applies the row number limit before the shuffle, so even a hot key (a tree with
    # a sensor) shuffles only two rows per input partition.
    recency_rank = F.row_number().over(
        Window.partitionBy("tree").orderBy(F.desc("age"), F.desc("reading_id"))
    )
    last_two = (
        readings.withColumn("recency", recency_rank)
        .filter("recency <= 2")
        .selectExpr(
            "tree",
            "0L AS n",
            "array(struct(age, reading_id, circumference)) AS last_two",
        )
    )
    counts = readings.groupBy("tree").agg(F.count("*").alias("n"))
    return _merge_summaries(last_two.unionByName(counts, allowMissingColumns=True))


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    last_two = F.slice(
        F.sort_array(F.flatten(F.collect_list("last_two")), asc=False), 1, 2
    )
    return (
        summaries.groupBy("tree")
        .agg(F.sum("n").alias("n"), last_two.alias("last_two"))
        .selectExpr(
            "tree",
            "n",
            *(
                f"last_two[0].{name} AS {name}"
                for name in ("reading_id", "age", "circumference")
            ),
            "circumference - coalesce(get(last_two, 1).circumference, 0) AS new_growth",
            "age - coalesce(get(last_two, 1).age, 0) AS elapsed",
            "last_two",
        )
    )


def stream_tree_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``tree_monthly``: mean circumference and its standard error per calendar month.

    Readings are deduplicated, and a late reading updates its own month regardless of the delay.
    There is therefore no watermark, and the state holds one entry per distinct reading.
    """
    table = KeyedTable(
        BatchLog(spark, output_dir, "tree_monthly"),
        ["month_start"],
        _MONTHLY_STATS_SCHEMA,
        n_parts=1,
    )
    source = Feed(spark, data_dir, pace)
    readings_schema = TREE_READINGS.only("tree", "circumference", "measured_at")
    readings = deduplicate_stream(source.read(readings_schema).dropna())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_stats = batch_df.groupBy(
            F.expr("trunc(date(measured_at), 'month') AS month_start")
        ).agg(
            F.expr("count(1) AS n"),
            F.expr("avg(circumference) AS mean_mm"),
            F.expr("count(1) * var_pop(circumference) AS squares"),
        )
        table.upsert(
            _with_standard_error(monthly_stats), batch_id, _merge_monthly_moments
        )

    run(
        readings,
        "update",
        upsert_batch,
        table.log.output,
        source,
        get_state_store_conf(spark),
    )
    return table.read().drop("squares")


def _merge_monthly_moments(months: DataFrame) -> DataFrame:
    """Merge stored and new moments per month, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    pooled = months.groupBy("month_start").agg(
        F.expr("sum(n) AS n"),
        F.expr("sum(n * mean_mm) / sum(n) AS mean_mm"),
        F.expr(
            "sum(squares) + pow(max(mean_mm) - min(mean_mm), 2) * min(n) * max(n) / sum(n) AS squares"
        ),
    )
    return _with_standard_error(pooled)


def _with_standard_error(months: DataFrame) -> DataFrame:
    return months.withColumn(
        "se", snap_to_zero(F.expr("sqrt(try_divide(squares, n - 1) / n)"))
    )
