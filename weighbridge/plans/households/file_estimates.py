"""Estimates computed directly from raw files, using the replicate weights available in each file."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.functions.parsing import parse_strict_number, unquote
from weighbridge.operators.design import WideReplicates
from weighbridge.operators.estimation import (
    ESTIMATE_COLUMNS,
    replicate_errors,
    with_interval,
)
from weighbridge.operators.lines import (
    extract_file_headers,
    evaluate_once,
    column_positions,
    split_lines,
)
from weighbridge.operators.reshape import explode_rows
from weighbridge.plans.households.deliveries import read_deliveries
from weighbridge.plans.households.temperatures import REGIONS
from weighbridge.sources.outputs import Output, save

BY_REGION = {"REGIONC": tuple(REGIONS)}


def household_file_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measured: Sequence[str] = ("TEMPHOME", "TEMPGONE", "TEMPNITE"),
    by: Mapping[str, Sequence[int] | None] | Sequence[str] = BY_REGION,
    weight: str = "NWEIGHT",
    replicate_prefix: str = "BRRWT",
) -> DataFrame:
    """Estimate weighted means for heated homes by file, group and variable, with 95% confidence intervals.

    ``by`` lists the grouping columns or maps each to its valid codes; invalid codes are grouped under
    null. Replicate weights are the columns in each file's header named ``replicate_prefix`` followed
    by digits; files without any get no standard errors. Only plain unsigned numbers are treated
    as valid values. Writes ``file_estimates``.
    """
    valid_codes = by if isinstance(by, Mapping) else dict.fromkeys(by)
    group_columns = ["file_name", *map(str.lower, valid_codes)]
    input_columns = ["HEATHOME", weight, *valid_codes, *measured]
    replicate_pattern = rf"\A{re.escape(replicate_prefix)}[0-9]+\z"
    replicate_columns = F.filter(
        F.array_distinct("names"), lambda name: name.rlike(replicate_pattern)
    )
    layout = {
        "places": column_positions(F.lit(input_columns)),
        "weight_places": column_positions(F.array_prepend(replicate_columns, weight)),
    }

    def get_number(name: str) -> Column:
        return F.get("numbers", input_columns.index(name))

    def parse_group_code(name: str) -> Column:
        is_valid = (
            get_number(name) % 1 == 0
            if valid_codes[name] is None
            else get_number(name).isin(*valid_codes[name])
        )
        return F.when(is_valid, get_number(name).try_cast("int")).alias(name.lower())

    def build_aggregates(i: int) -> list[Column]:
        value, w = F.col(f"_value{i}"), F.col("_w")
        mean = F.try_divide(F.sum(value * w), F.sum(F.when(value.isNotNull(), w)))
        return [F.count(value).alias(f"_n{i}"), mean.alias(f"_mean{i}")]

    lines = read_deliveries(spark, data_dir)
    means = (
        split_lines(lines.filter("line_no > 1"), extract_file_headers(lines), layout)
        .filter("reason IS NULL")
        .withColumn("numbers", evaluate_once(_parse_numbers_at("places")))
        .filter((get_number("HEATHOME") == 1) & (get_number(weight) > 0))
        .select(
            "file_name",
            *map(parse_group_code, valid_codes),
            *(get_number(name).alias(f"_value{i}") for i, name in enumerate(measured)),
            _parse_numbers_at("weight_places").alias("_weights"),
        )
        # Explode the weights just before the partial aggregation so only totals are shuffled.
        .selectExpr("*", "posexplode_outer(_weights) AS (_place, _w)")
        .groupBy(*map(quoted, group_columns), F.expr("nullif(_place, 0) AS replicate"))
        .agg(
            F.expr("0L AS n_unmatched"),
            *(
                agg_expr
                for i in range(len(measured))
                for agg_expr in build_aggregates(i)
            ),
        )
    )
    row_specs = {
        name: {"n": f"_n{i}", "estimate": f"_mean{i}"}
        for i, name in enumerate(measured)
    }
    estimates = explode_rows(means, ["*"], "variable", row_specs).filter("n > 0")
    design = WideReplicates(weight=weight, columns=(), missing="skip")
    result_df = with_interval(
        replicate_errors(estimates, design, [*group_columns, "variable"])
    )
    with Output(spark, output_dir, "file_estimates").new_version() as path:
        saved_df = save(
            result_df.select(
                *map(quoted, group_columns),
                "variable",
                "n",
                "n_repl",
                *ESTIMATE_COLUMNS,
            ),
            path,
        )
    return saved_df


def _parse_numbers_at(positions_column: str) -> Column:
    raw_values = F.transform(
        positions_column, lambda position: unquote(F.get("fields", position))
    )
    return F.transform(
        raw_values,
        lambda text: F.when(~text.startswith("-"), parse_strict_number(text, "double")),
    )
