"""Published reports on building operating hours by division and activity.

Each estimate is computed on two bases: per building, and per unit of floor area, which gives
larger buildings more weight. Null values and weights propagate to every dependent estimate,
so missing data is visible in the report instead of silently biasing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighbridge.functions.numeric import strict_sum
from weighbridge.functions.text import format_interval, format_long_date
from weighbridge.operators.codebook import Labels
from weighbridge.operators.design import REPLICATE_COLUMNS
from weighbridge.operators.estimation import (
    ESTIMATE_COLUMNS,
    estimate_shares,
    replicate_errors,
    with_interval,
)
from weighbridge.operators.reshape import explode_rows, to_wide
from weighbridge.plans.buildings.records import (
    BASES,
    CELL_KEYS,
    LABEL_COLUMNS,
    REPORT_DESIGN,
    WEEK_SHARE_SQL,
    WEIGHTS,
    filter_selected_activities,
    read_labels,
    read_reported,
    compute_totals_by_basis,
)
from weighbridge.sources.delimited import write_delimited
from weighbridge.sources.outputs import Output, save
from weighbridge.sources.schemas import BUILDINGS
from weighbridge.workspace import checkpoint_aggregate


@dataclass(frozen=True)
class DisplayLayout:
    """Layout of a display table, with ``down`` as the row keys and ``across`` as the pivot column."""

    down: Sequence[str]
    across: str
    codes: Sequence[int]
    prefix: str

    @property
    def cells(self) -> dict[int, str]:
        return {code: f"{self.prefix}_{code}" for code in self.codes}

    def table(
        self, estimates: DataFrame, decimals: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        formatted = estimates.withColumn("text", format_interval(decimals))
        return to_wide(
            formatted, self.across, "text", self.cells, [*partition_by, *self.down]
        )

    def write(
        self,
        table: DataFrame,
        labels: Labels,
        path: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write delimited tables with labelled rows and column headers, both sorted by code."""
        row_labels = {code_col: LABEL_COLUMNS[code_col] for code_col in self.down}
        id_cols = [
            *partition_by,
            *(name for pair in row_labels.items() for name in pair),
        ]
        df = labels.apply(table, row_labels).orderBy(
            *partition_by, *map(F.asc_nulls_last, self.down)
        )
        headers = labels.headings(self.across, self.codes, taken=id_cols)
        write_delimited(
            df.select(*id_cols, *self.cells.values()).toDF(*id_cols, *headers),
            path,
            split_by=partition_by,
        )


ACTIVITY_BY_DIVISION = DisplayLayout(
    down=["pba"], across="cendiv", codes=range(1, 10), prefix="div"
)
CELL_BY_CLASS = DisplayLayout(
    down=CELL_KEYS, across="wkhrsc", codes=range(1, 8), prefix="class"
)


def building_use_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main report: the share of the week that buildings are in use, with 95% confidence intervals.

    Writes ``building_use_report`` with the plot-ready ``estimates``, a display table per basis
    under ``tables``, and the ``run_date``.
    """
    estimates = _estimate_usage(spark, data_dir)
    labels = read_labels(spark, data_dir)
    labelled = labels.apply(
        estimates, {code_col: LABEL_COLUMNS[code_col] for code_col in CELL_KEYS}
    )
    with Output(spark, output_dir, "building_use_report").new_version() as path:
        report = save(
            labelled.select(
                "basis", *CELL_KEYS, "division", "activity", "n", *ESTIMATE_COLUMNS
            ),
            f"{path}/estimates",
        )
        tables = ACTIVITY_BY_DIVISION.table(report, 2, ["basis"])
        ACTIVITY_BY_DIVISION.write(tables, labels, f"{path}/tables", ["basis"])
        spark.range(1, numPartitions=1).select(
            format_long_date(F.current_date())
        ).write.text(f"{path}/run_date")
    return report


def building_use_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format the main report with activities as rows and divisions as columns, and write one table per basis."""
    tables = checkpoint_aggregate(
        ACTIVITY_BY_DIVISION.table(_estimate_usage(spark, data_dir), 2, ["basis"])
    )
    labels = read_labels(spark, data_dir)
    with Output(spark, output_dir, "building_use_table").new_version() as path:
        ACTIVITY_BY_DIVISION.write(tables, labels, path, ["basis"])
    labelled = labels.apply(tables, {"pba": "activity"})
    return labelled.select(
        "basis", "pba", "activity", *ACTIVITY_BY_DIVISION.cells.values()
    )


def building_hours_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full report: mean weekly hours and hours class shares, with 95% confidence intervals.

    The cleaned records and their weights are materialized once as ``buildings_clean`` and reused
    by later runs. Writes ``building_hours_report`` with four labelled tables under
    ``estimates`` and their display tables under ``mean_tables`` and ``share_tables``.
    """
    labels = read_labels(spark, data_dir)
    estimates = labels.apply(
        _estimate_hours(_materialize_subset(spark, data_dir, output_dir)), LABEL_COLUMNS
    )
    with Output(spark, output_dir, "building_hours_report").new_version() as path:
        report = save(estimates, f"{path}/estimates", split_by=["basis", "measure"])
        for measure, layout, decimals in (
            ("mean", ACTIVITY_BY_DIVISION, 1),
            ("share", CELL_BY_CLASS, 2),
        ):
            tables = layout.table(
                report.filter(F.col("measure") == measure), decimals, ["basis"]
            )
            layout.write(tables, labels, f"{path}/{measure}_tables", ["basis"])
    return report.select("basis", "measure", *CELL_KEYS, "wkhrsc", *ESTIMATE_COLUMNS)


def building_hours_class_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format hours class shares with one row per division and activity, and write the table with labels."""
    buildings = _read_reported_hours(spark, data_dir, "wkhrsc")
    table = checkpoint_aggregate(
        CELL_BY_CLASS.table(
            estimate_shares(buildings, REPORT_DESIGN, ["wkhrsc"], CELL_KEYS), 2
        )
    )
    with Output(spark, output_dir, "building_hours_class_table").new_version() as path:
        CELL_BY_CLASS.write(table, read_labels(spark, data_dir), path)
    return table


def building_division_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each division's buildings in each activity and hours class."""
    buildings = _read_reported_hours(spark, data_dir, "wkhrsc")
    shares = estimate_shares(buildings, REPORT_DESIGN, ["pba", "wkhrsc"], ["cendiv"])
    return shares.select(*CELL_KEYS, "wkhrsc", "n", *ESTIMATE_COLUMNS)


def building_replicate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-replicate mean weekly hours from which the standard errors are derived."""
    buildings = _read_reported_hours(spark, data_dir, "wkhrs", "sqft")
    return (
        compute_totals_by_basis(buildings, REPORT_DESIGN, CELL_KEYS, "wkhrs")
        .filter("replicate IS NOT NULL")
        .selectExpr(
            *CELL_KEYS,
            "replicate AS repl_id",
            "building_weight AS total_weight",
            "try_divide(building_amount, building_weight) AS mean_hours",
            "try_divide(area_amount, area_weight) AS area_mean_hours",
        )
    )


def _read_reported_hours(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read buildings with non-imputed hours for share estimation, filling null base weights with 0."""
    buildings = read_reported(
        spark, data_dir, ["wkhrs", "wkhrsc"], *CELL_KEYS, *columns, *WEIGHTS
    )
    return filter_selected_activities(buildings).withColumn(
        "finalwt", F.expr("coalesce(finalwt, 0D)")
    )


def _materialize_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    table_spec = BUILDINGS.only(
        "pubid", *CELL_KEYS, "sqft", "wkhrs", "wkhrsc", *WEIGHTS
    ).retyped(pba="int")

    def write(path: str) -> None:
        buildings = filter_selected_activities(
            read_reported(spark, data_dir, ["wkhrs", "wkhrsc"], *table_spec.columns)
        )
        # The 198 weight columns have high cardinality, so Parquet would build dictionaries and then discard them.
        buildings.write.option("parquet.enable.dictionary", False).parquet(path)

    return spark.read.schema(table_spec.ddl).parquet(
        Output(spark, output_dir, "buildings_clean").build_once(write)
    )


def _estimate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    buildings = read_reported(
        spark, data_dir, ["wkhrs", "sqft"], *CELL_KEYS, "wkhrs", "sqft", *WEIGHTS
    )
    totals = compute_totals_by_basis(
        filter_selected_activities(buildings), REPORT_DESIGN, CELL_KEYS, WEEK_SHARE_SQL
    )
    basis_exprs = {
        basis: {"estimate": F.try_divide(f"{basis}_amount", f"{basis}_weight")}
        for basis in BASES
    }
    means = explode_rows(totals, [*CELL_KEYS, *REPLICATE_COLUMNS], "basis", basis_exprs)
    return with_interval(replicate_errors(means, REPORT_DESIGN, ["basis", *CELL_KEYS]))


def _estimate_hours(buildings: DataFrame) -> DataFrame:
    """Compute all four estimate tables in one scan, deriving both shares and means from hours class totals."""
    # Only per-building shares may treat a null base weight as 0. Set hours and area to null
    # on those rows so that the null still propagates to every other estimate.
    buildings = buildings.withColumns(
        {
            "wkhrs": F.expr("nvl2(finalwt, wkhrs, NULL)"),
            "sqft": F.expr("nvl2(finalwt, sqft, NULL)"),
            "finalwt": F.expr("coalesce(finalwt, 0D)"),
        }
    )
    class_keys = [*CELL_KEYS, "wkhrsc"]
    cell_window = Window.partitionBy(*CELL_KEYS, "replicate").orderBy("wkhrsc")
    unbounded_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    estimate_exprs = {}
    for basis in BASES:
        weight, amount = (
            strict_sum(f"{basis}_{suffix}", unbounded_window)
            for suffix in ("weight", "amount")
        )
        estimate_exprs[f"{basis}_share"] = F.try_divide(f"{basis}_weight", weight)
        estimate_exprs[f"{basis}_mean"] = F.try_divide(amount, weight)
    wide = compute_totals_by_basis(
        buildings, REPORT_DESIGN, class_keys, "wkhrs"
    ).withColumns({**estimate_exprs, "class_no": F.row_number().over(cell_window)})
    by_basis = explode_rows(
        wide,
        ["*"],
        "basis",
        {b: {"share": f"{b}_share", "mean": f"{b}_mean"} for b in BASES},
    )
    measures = {
        "share": {"wkhrsc": "wkhrsc", "estimate": "share"},
        "mean": {"wkhrsc": F.lit(None), "estimate": "mean"},
    }
    estimates = explode_rows(
        by_basis,
        ["basis", *CELL_KEYS, *REPLICATE_COLUMNS, "class_no"],
        "measure",
        measures,
    )
    # The cell mean is repeated on every class row, so deduplicate by keeping the first.
    errors = replicate_errors(
        estimates.filter("measure = 'share' OR class_no = 1"),
        REPORT_DESIGN,
        ["basis", "measure", *class_keys],
    )
    is_share = F.col("measure") == "share"
    intervals = with_interval(
        errors, low=F.when(is_share, 0.0), high=F.when(is_share, 1.0)
    )
    return intervals.select("basis", "measure", *class_keys, *ESTIMATE_COLUMNS)
