"""Standard batting queries implemented with the DataFrame API.

Rows are never deduplicated because stints have no unique key. Each exact query also has a SQL
equivalent, which can be run with :func:`weighbridge.plans.batting.answer_by_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.numeric import floor_div, strict_sum
from weighbridge.operators.reshape import explode_rows
from weighbridge.sources.schemas import BATTING
from weighbridge.sources.tables import read_table

IS_MODERN = "yearid > 1999"
IS_TWENTY_TWENTY = "hr >= 20 AND sb >= 20"


def batting_stint_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stint with its player, season and league."""
    return read_table(spark, data_dir, BATTING).selectExpr(
        "playerid", "yearid", "lgid AS league", "stint"
    )


def batting_stint_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batting average (hits / at bats) per stint, or null for a stint with no at bats."""
    batting = read_table(spark, data_dir, BATTING)
    return batting.selectExpr(
        "playerid", "yearid", "lgid AS league", "try_divide(h, ab) AS batting_avg"
    )


def batting_max_hit_by_pitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum hit-by-pitch count in a single stint."""
    return read_table(spark, data_dir, BATTING).agg(F.max("hbp").alias("max_hbp"))


def batting_career_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total hits / total at bats per player, or null if either count is null in any stint."""
    return (
        read_table(spark, data_dir, BATTING)
        .groupBy("playerid")
        .agg(strict_sum("h").alias("hits"), strict_sum("ab").alias("at_bats"))
        .withColumn("batting_avg", F.try_divide("hits", "at_bats"))
    )


def batting_sum_of_stint_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each player's per-stint batting averages. Not to be confused with the career average."""
    stint_avg = F.try_divide("h", "ab")
    agg_exprs = [
        F.count(stint_avg).alias("n_averages"),
        F.sum(stint_avg).alias("avg_total"),
    ]
    return read_table(spark, data_dir, BATTING).groupBy("playerid").agg(*agg_exprs)


def batting_season_hit_by_pitch(
    spark: SparkSession, data_dir: str, season: int = 2016
) -> DataFrame:
    """Return the hit-by-pitch count for each stint in the given season."""
    return (
        read_table(spark, data_dir, BATTING)
        .filter(F.col("yearid") == season)
        .select("playerid", "hbp")
    )


def batting_home_run_leaders(
    spark: SparkSession, data_dir: str, more_than: int = 400
) -> DataFrame:
    """Return players whose home run total since 2000 exceeds ``more_than``, in descending order."""
    return (
        read_table(spark, data_dir, BATTING)
        .filter(IS_MODERN)
        .groupBy("playerid")
        .agg(F.sum("hr").alias("hr"))
        .filter(F.col("hr") > more_than)
        .orderBy(F.desc("hr"))
    )


def batting_twenty_twenty_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per season since 2000 with at least 20 home runs and 20 stolen bases across stints."""
    return (
        read_table(spark, data_dir, BATTING)
        .filter(f"{IS_MODERN} AND playerid IS NOT NULL")
        .groupBy("playerid", "yearid")
        .agg(F.sum("hr").alias("hr"), F.sum("sb").alias("sb"))
        .filter(IS_TWENTY_TWENTY)
        .groupBy("yearid")
        .agg(F.count("*").alias("n"))
    )


def batting_distinct_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player counts per season and per decade, with about 1% relative error.

    Builds one HyperLogLog sketch per season and merges the sketches by decade, so the data is
    scanned once and player IDs are never shuffled.
    """
    season_sketches = (
        read_table(spark, data_dir, BATTING)
        .filter("playerid IS NOT NULL AND yearid IS NOT NULL")
        .groupBy("yearid")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("playerid"), 14).alias("sketch"),
        )
    )
    decade = (floor_div("yearid", 10) * 10).try_cast("int")
    spans = {"season": {"first_year": "yearid"}, "decade": {"first_year": decade}}
    return (
        explode_rows(season_sketches, ["n_rows", "sketch"], "span", spans)
        .groupBy("span", "first_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players"),
        )
    )
