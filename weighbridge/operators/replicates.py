"""Validate and reshape replicate weights stored in long format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.operators.design import LongReplicates
from weighbridge.operators.joins import lookup_join

_AUDIT_REASON_SQL = """
    CASE WHEN NOT _on_file THEN 'no_{unit}'
         WHEN n_repl = 0 THEN 'no_weights'
         WHEN n_repl < n_expected THEN 'incomplete'
         WHEN n_null > 0 THEN 'null_weight'
         WHEN n_not_positive > 0 THEN 'not_positive'
    END
"""


def audit_replicates(
    units: DataFrame, design: LongReplicates, period: str, unit: str = "unit"
) -> DataFrame:
    """Report units with missing, incomplete or invalid replicate weights, and orphaned weights with no unit.

    Each unit is expected to have every replicate in its ``period``, which is one of the design's join keys.
    Returns one row per failing key, with its first ``problem`` and the supporting counts.
    """
    design.check(units)
    weight = quoted(design.weight)
    # A single aggregation over the union replaces a count and a full outer join.
    counts = (
        design.table.select(*design.on, design.weight, F.lit(False).alias("_is_unit"))
        .unionByName(
            units.select(*design.on, F.lit(True).alias("_is_unit")),
            allowMissingColumns=True,
        )
        .groupBy(*design.on)
        .agg(
            F.expr("bool_or(_is_unit) AS _on_file"),
            F.expr("count_if(NOT _is_unit) AS n_repl"),
            F.expr(f"count_if(NOT _is_unit AND {weight} IS NULL) AS n_null"),
            F.expr(f"count_if({weight} <= 0) AS n_not_positive"),
        )
    )
    expected_counts = design.table.groupBy(period).agg(
        F.count_distinct(design.replicate).alias("n_expected")
    )
    return (
        lookup_join(counts, expected_counts, [period], spread_by=design.on)
        .fillna(0, ["n_expected"])
        .withColumn("problem", F.expr(_AUDIT_REASON_SQL.format(unit=unit)))
        .filter("problem IS NOT NULL")
        .select(
            *design.on, "problem", "n_repl", "n_expected", "n_null", "n_not_positive"
        )
    )


def widen_replicates(
    units: DataFrame, design: LongReplicates, period: str
) -> DataFrame:
    """Add a ``weights`` array with one element per replicate in the unit's period, in ascending replicate order.

    Missing weights are null. A unit has at most one row per replicate, so the collected arrays are
    never longer than the output array.
    """
    design.check(units)
    replicate_ids = design.table.groupBy(period).agg(
        F.sort_array(F.collect_set(design.replicate)).alias("_places")
    )
    pairs = F.struct(
        F.col(design.replicate).alias("replicate"), F.col(design.weight).alias("weight")
    )
    unit_weights = design.table.groupBy(*design.on).agg(
        F.sort_array(F.collect_list(pairs)).alias("_held")
    )
    # Nearly all units have every replicate, so only incomplete units need the slower per-replicate search.
    weights_sql = """
        CASE WHEN _places IS NULL THEN array()
             WHEN size(_held) = size(_places) THEN _held.weight
             ELSE transform(_places, r -> get(_held, int(array_position(_held.replicate, r)) - 1).weight)
        END
    """
    # Use a sort-merge join: the arrays are already partitioned by unit and far exceed Spark's file-based size estimate.
    units_with_weights = units.join(unit_weights.hint("merge"), list(design.on), "left")
    joined = lookup_join(
        units_with_weights, replicate_ids, [period], spread_by=design.on
    )
    return joined.select(*units.columns, F.expr(weights_sql).alias("weights"))
