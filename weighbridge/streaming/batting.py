"""Streaming aggregation of batting stints into season totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.plans.batting.questions import IS_MODERN, IS_TWENTY_TWENTY
from weighbridge.sources.keyed import BatchLog, KeyedTable
from weighbridge.sources.schemas import BATTING
from weighbridge.streaming.runner import CATCH_UP, Feed, Pace, get_state_store_conf, run

_SEASON_KEYS = ("playerid", "yearid")
_TOTALS_SCHEMA = "playerid string, yearid int, hr bigint, sb bigint"


def stream_twenty_twenty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``twenty_twenty``: player seasons with at least 20 home runs and 20 stolen bases.

    Stints may arrive years late, so season state is never evicted. A negative correction can
    disqualify a season, so every season that may once have qualified is kept up to date,
    and those that no longer qualify are filtered out on read.
    """
    table = KeyedTable(
        BatchLog(spark, output_dir, "twenty_twenty"), _SEASON_KEYS, _TOTALS_SCHEMA
    )
    source = Feed(spark, data_dir, pace)
    season_totals_df = (
        source.read(BATTING.only(*_SEASON_KEYS, "hr", "sb"))
        .filter(f"{IS_MODERN} AND playerid IS NOT NULL")
        # Skip stints that change neither total to avoid an unnecessary state store read and write.
        .filter("hr != 0 OR sb != 0")
        .groupBy(*_SEASON_KEYS)
        .agg(
            F.expr("sum(hr) AS hr"),
            F.expr("sum(sb) AS sb"),
            F.expr(
                "least(sum(greatest(hr, 0)), sum(greatest(sb, 0))) AS before_corrections"
            ),
        )
        .filter("before_corrections >= 20")
        .drop("before_corrections")
    )
    run(
        season_totals_df,
        "update",
        table.upsert,
        table.log.output,
        source,
        get_state_store_conf(spark),
    )
    return table.read().filter(IS_TWENTY_TWENTY)
