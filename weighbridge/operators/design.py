"""Replicate-weight survey designs: weight layouts and the weighted aggregation for each.

Every estimate in this library is a function of weighted totals. A design computes those totals
once for the full sample and once per replicate, in a single aggregation, and all later steps
operate on one row per group and replicate instead of on the input records.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import (
    alias_columns,
    quoted,
    quoted_list,
    sql_array,
    sql_double,
)
from weighbridge.operators.reshape import get_prefixed_columns
from weighbridge.validation import (
    require_choice,
    require_columns,
    require_numeric,
    require_unreserved,
)

MISSING_RULES = ("propagate", "skip")

# Metadata columns in replicate totals, in addition to the grouping keys and the totals.
REPLICATE_COLUMNS = ("replicate", "n", "n_unmatched")

# NaN marks missing values during aggregation: unlike null, it propagates through sums at no extra cost per row.
_NAN_SQL = "double('NaN')"

# Number of weights aggregated per hash-table lookup. Larger blocks only lengthen the generated code.
_BLOCK_SIZE = 6


@dataclass(frozen=True, kw_only=True)
class SurveyDesign(ABC):
    """Base class for replicate-weight survey designs.

    weight: column with the full-sample weight.
    fay: Fay's perturbation factor; 0 is classical balanced repeated replication.
    missing: with ``propagate``, a missing weight, a unit without replicates or an undefined
        replicate makes the results that depend on it null. With ``skip``, missing weights
        count as 0 and undefined replicates are excluded.
    offset: added to every replicate weight after the other rules; not applied to the full-sample weight.
    negative_as_zero: treat negative weights as 0.
    """

    weight: str
    fay: float = 0.5
    missing: str = "propagate"
    offset: float = 0.0
    negative_as_zero: bool = False

    def __post_init__(self) -> None:
        require_choice("missing", self.missing, MISSING_RULES)
        if not 0 <= self.fay < 1:
            raise ValueError(
                f"the Fay factor must be at least 0 and below 1, not {self.fay}"
            )

    def totals(
        self,
        units: DataFrame,
        by: Sequence[str],
        values: Mapping[str, Column | str],
        extremes: Mapping[str, Column | str] | None = None,
    ) -> DataFrame:
        """Return weighted totals of ``values``, with one row per group and replicate.

        ``replicate`` is null on the full-sample row, where ``n`` counts the group's units and
        ``n_unmatched`` counts those without replicate weights. A total is null if any input value is null.
        Each entry in ``extremes`` adds ``<name>_min`` and ``<name>_max`` over units with positive weight.
        """
        extremes = extremes or {}
        require_columns(units, by)
        require_unreserved(by, [*REPLICATE_COLUMNS, *values])
        self.check(units)
        inputs, aggregates = {}, {}
        for i, (name, value) in enumerate(values.items()):
            inputs[f"_value{i}"] = F.coalesce(value, F.expr(_NAN_SQL))
            aggregates[quoted(name)] = f"nanvl(sum(_value{i} * {{w}}), NULL)"
        for i, (name, value) in enumerate(extremes.items()):
            inputs[f"_extreme{i}"] = value
            for agg_func in ("min", "max"):
                aggregates[quoted(f"{name}_{agg_func}")] = (
                    f"{agg_func}(if({{w}} > 0, _extreme{i}, NULL))"
                )
        return self._aggregate(units, list(by), inputs, aggregates)

    @abstractmethod
    def check(self, units: DataFrame) -> None:
        """Validate that the input tables have the columns the design requires."""

    @abstractmethod
    def _aggregate(
        self,
        units: DataFrame,
        by: list[str],
        inputs: Mapping[str, Column | str],
        aggregates: Mapping[str, str],
    ) -> DataFrame:
        """Evaluate SQL ``aggregates`` over ``inputs``, substituting each weight for the ``{w}`` placeholder."""

    def _usable(self, weight: str, is_replicate: str) -> str:
        """Return SQL that applies the missing-value, negative-weight and offset rules to a weight."""
        weight = (
            f"coalesce({weight}, {_NAN_SQL if self.missing == 'propagate' else '0D'})"
        )
        if self.negative_as_zero:
            weight = f"greatest({weight}, 0D)"
        return (
            f"({weight} + if({is_replicate}, {sql_double(self.offset)}, 0D))"
            if self.offset
            else weight
        )


@dataclass(frozen=True, kw_only=True)
class WideReplicates(SurveyDesign):
    """Wide-format replicate weights, stored in ``columns`` of the unit table and numbered from 1. No join is needed."""

    columns: Sequence[str]

    @classmethod
    def by_prefix(
        cls, units: DataFrame, prefix: str, **design_kwargs
    ) -> WideReplicates:
        """Create a design from the columns named ``prefix`` plus a numeric suffix, in numeric order."""
        numbered_cols = [
            (int(suffix), name)
            for suffix, name in get_prefixed_columns(units, prefix).items()
            if suffix.isdecimal()
        ]
        if not numbered_cols:
            raise ValueError(f"no column is named {prefix!r} followed by a number")
        return cls(columns=[name for _, name in sorted(numbered_cols)], **design_kwargs)

    def check(self, units: DataFrame) -> None:
        require_numeric(units, [self.weight, *self.columns])

    def _aggregate(
        self,
        units: DataFrame,
        by: list[str],
        inputs: Mapping[str, Column | str],
        aggregates: Mapping[str, str],
    ) -> DataFrame:
        # Explode each row into blocks of weights just before the partial aggregation, so the shuffle
        # size depends on groups times replicates rather than on the number of records.
        keys = [quoted(key) for key in by]
        n_replicates = len(self.columns)
        weights = F.expr(
            f"CAST(array({quoted_list([self.weight, *self.columns])}) AS array<double>) AS _weights"
        )
        slot_weights = [
            self._usable(f"get(_weights, _first + {i})", "true" if i else "_first > 0")
            for i in range(_BLOCK_SIZE)
        ]
        slot_template = (
            "struct("
            + ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
            + ")"
        )
        block_sql = sql_array(
            slot_template.replace("{w}", f"_w{i}") for i in range(_BLOCK_SIZE)
        )
        return (
            units.select(*keys, *alias_columns(inputs), weights)
            .selectExpr(
                "*", f"explode(sequence(0, {n_replicates}, {_BLOCK_SIZE})) AS _first"
            )
            .selectExpr(
                *keys,
                *inputs,
                "_first",
                *(f"{weight} AS _w{i}" for i, weight in enumerate(slot_weights)),
            )
            .groupBy(*keys, "_first")
            .agg(F.expr("count(1) AS n"), F.expr(f"{block_sql} AS _block"))
            .selectExpr("*", "posexplode(_block) AS (_slot, _totals)")
            .filter(f"_first + _slot <= {n_replicates}")
            .selectExpr(
                *keys,
                "nullif(_first + _slot, 0) AS replicate",
                "n",
                "0L AS n_unmatched",
                "_totals.*",
            )
        )


@dataclass(frozen=True, kw_only=True)
class LongReplicates(SurveyDesign):
    """Long-format replicate weights, stored in a ``table`` with one row per unit and replicate.

    ``on`` lists the join keys and ``replicate`` names the replicate ID column. The weight column
    must have the same name in both tables. Weights without a matching unit are ignored.
    """

    table: DataFrame
    on: Sequence[str]
    replicate: str

    def check(self, units: DataFrame) -> None:
        require_columns(units, self.on)
        require_numeric(units, [self.weight])
        require_columns(self.table, [*self.on, self.replicate], "the replicate table")
        require_numeric(self.table, [self.weight], "the replicate table")

    def _aggregate(
        self,
        units: DataFrame,
        by: list[str],
        inputs: Mapping[str, Column | str],
        aggregates: Mapping[str, str],
    ) -> DataFrame:
        keys = [quoted(key) for key in by]
        weight = f"double({quoted(self.weight)})"
        join_keys = {f"_id{i}": quoted(key) for i, key in enumerate(self.on)}
        units = units.select(
            *keys,
            *alias_columns(join_keys),
            *alias_columns(inputs),
            F.expr(f"{self._usable(weight, 'false')} AS _w"),
        )
        replicate_weights = self.table.selectExpr(
            *(f"{key} AS {alias}" for alias, key in join_keys.items()),
            f"{quoted(self.replicate)} AS replicate",
            f"{self._usable(weight, 'true')} AS _w",
        ).filter("replicate IS NOT NULL")
        # A unit without replicate weights has a null replicate after the left join. It is aggregated
        # into its group's full-sample row with zero weight and counted as unmatched.
        replicate_rows = (
            units.drop("_w")
            # Force a sort-merge join: based on compressed size, Spark would broadcast millions of weight rows.
            .hint("merge")
            .join(replicate_weights, list(join_keys), "left")
            .selectExpr(
                *keys,
                *inputs,
                "replicate",
                "coalesce(_w, 0D) AS _w",
                "replicate IS NULL AS _unmatched",
            )
        )
        return (
            units.selectExpr(
                *keys, *inputs, "NULL AS replicate", "_w", "false AS _unmatched"
            )
            .unionByName(replicate_rows)
            .groupBy(*keys, "replicate")
            .agg(
                F.expr("count_if(NOT _unmatched) AS n"),
                F.expr("count_if(_unmatched) AS n_unmatched"),
                *(
                    F.expr(sql.replace("{w}", "_w") + f" AS {name}")
                    for name, sql in aggregates.items()
                ),
            )
        )
