"""Read, filter, label and validate building records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.parsing import parse_integer_code
from weighbridge.operators.cleaning import FLAG_PREFIX, drop_imputed
from weighbridge.operators.codebook import Labels, parse_levels, find_unknown_codes
from weighbridge.operators.design import SurveyDesign, WideReplicates
from weighbridge.operators.reshape import to_long
from weighbridge.sources.delimited import CSV_OPTIONS, write_delimited
from weighbridge.sources.outputs import Output
from weighbridge.sources.schemas import BUILDING_REPLICATES, BUILDINGS, CODEBOOK
from weighbridge.sources.tables import read_table

# Codes of the commercial activities that the reports cover.
ACTIVITIES = (2, 4, 6, 8, 18, 23, 24, 25, 26)

WEEK_SHARE_SQL = "wkhrs / 168"
BASES = ("building", "area")
CELL_KEYS = ("cendiv", "pba")
WEIGHTS = ("finalwt", *BUILDING_REPLICATES)
LABEL_COLUMNS = {"cendiv": "division", "pba": "activity", "wkhrsc": "hours_class"}

# The reports add 0.1 to each replicate weight so that no cell has zero total weight in any replicate.
REPORT_DESIGN = WideReplicates(
    weight="finalwt", columns=BUILDING_REPLICATES, offset=0.1
)


def read_buildings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns for all buildings, parsing the activity code ``pba`` as an integer."""
    buildings = read_table(spark, data_dir, BUILDINGS.only(*columns))
    return with_activity_code(buildings) if "pba" in columns else buildings


def with_activity_code(buildings: DataFrame) -> DataFrame:
    return buildings.withColumn("pba", parse_integer_code("pba"))


def read_reported(
    spark: SparkSession, data_dir: str, reported_cols: Sequence[str], *columns: str
) -> DataFrame:
    """Read the given columns, excluding buildings with an imputed value in any of ``reported_cols``."""
    flag_cols = [FLAG_PREFIX + name for name in reported_cols]
    return drop_imputed(
        read_buildings(spark, data_dir, *columns, *flag_cols), reported_cols
    )


def filter_selected_activities(buildings: DataFrame) -> DataFrame:
    return buildings.filter(f"pba IN {ACTIVITIES}")


def compute_totals_by_basis(
    buildings: DataFrame, design: SurveyDesign, by: Sequence[str], value_sql: str
) -> DataFrame:
    """Compute replicate totals of a SQL expression on the building and floor area bases.

    The totals are returned as ``<basis>_weight`` and ``<basis>_amount``.
    """
    one = F.lit(1.0)
    sqft = F.col("sqft")
    amount = F.expr(value_sql)
    values = {
        "building_weight": one,
        "building_amount": amount,
        "area_weight": sqft,
        "area_amount": sqft * amount,
    }
    return design.totals(buildings, by, values)


def read_labels(spark: SparkSession, data_dir: str) -> Labels:
    return Labels(read_table(spark, data_dir, CODEBOOK), list(LABEL_COLUMNS))


def codebook_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the codebook's multi-line fields into a lookup table of variable, code and label."""
    return parse_levels(read_table(spark, data_dir, CODEBOOK))


def buildings_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled records for the selected activities, excluding those with imputed hours or area."""
    columns = ("pubid", *CELL_KEYS, "wkhrsc", "sqft", "wkhrs", "finalwt")
    buildings = filter_selected_activities(
        read_reported(spark, data_dir, ["wkhrs", "sqft"], *columns)
    )
    code_and_label_cols = [name for pair in LABEL_COLUMNS.items() for name in pair]
    return (
        read_labels(spark, data_dir)
        .apply(buildings, LABEL_COLUMNS)
        .selectExpr(
            "pubid",
            *code_and_label_cols,
            "sqft",
            f"{WEEK_SHARE_SQL} AS week_share",
            "finalwt",
        )
    )


def building_clean_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read buildings with non-imputed hours from a CSV cache, creating it on first use.

    The cache is written to ``buildings_clean_text``. Once it is complete, the source is not read again.
    """
    table_spec = BUILDINGS.only(
        "pubid", *CELL_KEYS, "sqft", "wkhrs", "wkhrsc", "finalwt"
    ).retyped(pba="int")
    cache_path = Output(spark, output_dir, "buildings_clean_text").build_once(
        lambda path: write_delimited(
            read_reported(spark, data_dir, ["wkhrs", "wkhrsc"], *table_spec.columns),
            path,
        )
    )
    return (
        spark.read.options(**CSV_OPTIONS, mode="FAILFAST")
        .schema(table_spec.ddl)
        .csv(cache_path)
    )


def building_replicates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the replicate weights to one row per building and replicate, adding the report offset."""
    buildings = read_buildings(spark, data_dir, "pubid", *BUILDING_REPLICATES)
    weights = to_long(
        buildings, ["pubid"], "finalwt", "repl_id", "repl_w", name_type="int"
    )
    return weights.withColumn("repl_w", F.col("repl_w") + REPORT_DESIGN.offset)


def building_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes found in the data but missing from the codebook, with a building count for each."""
    code_cols = (*LABEL_COLUMNS, "zsqft", "zwkhrs", "zwkhrsc")
    buildings = read_table(spark, data_dir, BUILDINGS.only(*code_cols))
    return find_unknown_codes(
        buildings, read_table(spark, data_dir, CODEBOOK), code_cols
    )
