"""Streaming survey estimates. State holds only replicate totals, never individual records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.cleaning import drop_imputed
from weighbridge.operators.design import WideReplicates
from weighbridge.operators.estimation import (
    ESTIMATE_COLUMNS,
    replicate_errors,
    replicate_means,
    with_interval,
)
from weighbridge.operators.joins import lookup_join
from weighbridge.plans.buildings.records import (
    CELL_KEYS,
    REPORT_DESIGN,
    WEEK_SHARE_SQL,
    WEIGHTS,
    filter_selected_activities,
    with_activity_code,
)
from weighbridge.plans.homes.estimates import AREA
from weighbridge.sources.keyed import BatchLog, KeyedTable
from weighbridge.sources.schemas import BUILDINGS, HOME_REPLICATES, HOME_WAVES
from weighbridge.sources.tables import read_table
from weighbridge.streaming.runner import (
    CATCH_UP,
    Feed,
    Pace,
    get_state_partition_conf,
    run,
)

_BUILDING_USE_SCHEMA = (
    "cendiv int, pba int, n bigint, est double, se double, lwr double, upr double"
)
_HOME = ("id", "survey_year")
_TV_GROUP = ("survey_year", *AREA)
_TV_HOMES = HOME_WAVES.only(*_HOME, *AREA, "w", "tv_n")
_TV_ESTIMATES_SCHEMA = (
    "survey_year int, division string, rurality string, n_repl bigint, est double, se double,"
    " totals array<struct<replicate: int, weight: double, sets: double>>"
)


def stream_building_use(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain ``building_use``, the share of the week in use and its confidence interval, as building records arrive.

    The state is small, so setting ``state_partitions`` below the session's shuffle partition count writes fewer files.
    """
    table = KeyedTable(
        BatchLog(spark, output_dir, "building_use"),
        CELL_KEYS,
        _BUILDING_USE_SCHEMA,
        n_parts=1,
    )
    source = Feed(spark, data_dir, pace)
    input_schema = BUILDINGS.only(*CELL_KEYS, "wkhrs", "zwkhrs", "zsqft", *WEIGHTS)
    stream_df = with_activity_code(source.read(input_schema))
    buildings_df = filter_selected_activities(
        drop_imputed(stream_df, ["wkhrs", "sqft"])
    )

    def upsert_batch(means_df: DataFrame, batch_id: int) -> None:
        # Each building updates every replicate of its cell, so a batch has all replicates of each changed cell.
        estimates_df = with_interval(
            replicate_errors(means_df, REPORT_DESIGN, CELL_KEYS)
        )
        table.upsert(estimates_df.select(*CELL_KEYS, "n", *ESTIMATE_COLUMNS), batch_id)

    running_means_df = replicate_means(
        buildings_df, REPORT_DESIGN, F.expr(WEEK_SHARE_SQL), CELL_KEYS
    )
    run(
        running_means_df,
        "update",
        upsert_batch,
        table.log.output,
        source,
        get_state_partition_conf(state_partitions),
    )
    return table.read()


def stream_tv_count_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain ``tv_count_errors`` as replicate weights arrive for existing homes.

    The first run loads the homes into the keyed table ``tv_count_homes``. Each batch looks up its
    homes there and rewrites only the affected groups, each of which stores its per-replicate totals.
    """
    homes_table = KeyedTable(
        BatchLog(spark, output_dir, "tv_count_homes"), _HOME, _TV_HOMES.ddl
    )
    if not homes_table.log.is_applied(0):
        homes_table.upsert(
            read_table(spark, data_dir, _TV_HOMES).filter("tv_n IS NOT NULL AND w > 0"),
            0,
        )
    table = KeyedTable(
        BatchLog(spark, output_dir, "tv_count_errors"), _TV_GROUP, _TV_ESTIMATES_SCHEMA
    )
    source = Feed(spark, data_dir, pace)

    def upsert_batch(weights_df: DataFrame, batch_id: int) -> None:
        batch_homes_df = homes_table.look_up(weights_df.select(*_HOME).distinct()).drop(
            "w"
        )
        joined_df = lookup_join(
            weights_df, batch_homes_df, _HOME, "inner", spread_by=["repl"]
        )
        if batch_id == 0:
            joined_df = joined_df.unionByName(
                homes_table.read(), allowMissingColumns=True
            )
        totals_df = joined_df.selectExpr(
            *_TV_GROUP, "repl AS replicate", "w AS weight", "w * tv_n AS sets"
        )
        table.upsert(
            _compute_tv_estimates(totals_df),
            batch_id,
            lambda df: _compute_tv_estimates(df.select(*_TV_GROUP, F.inline("totals"))),
        )

    stream_df = source.read(HOME_REPLICATES).filter("w IS NOT NULL")
    run(stream_df, "append", upsert_batch, table.log.output, source)
    return table.read().filter("n_repl > 0").drop("totals")


def _compute_tv_estimates(totals_df: DataFrame) -> DataFrame:
    """Compute each group's estimate, standard error and per-replicate ``totals``. A null replicate is the full sample."""
    sums_df = totals_df.groupBy(*_TV_GROUP, "replicate").agg(
        F.expr("sum(weight) AS weight"), F.expr("sum(sets) AS sets")
    )
    means_df = sums_df.selectExpr(
        "*", "try_divide(sets, weight) AS estimate", "0L AS n", "0L AS n_unmatched"
    )
    design = WideReplicates(weight="weight", columns=(), missing="skip")
    extra_aggs = {"totals": "collect_list(struct(replicate, weight, sets))"}
    return replicate_errors(means_df, design, _TV_GROUP, also=extra_aggs).drop(
        "n", "n_unmatched"
    )
