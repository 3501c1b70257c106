"""Ingestion of raw household CSV files with varying schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.parsing import parse_record_id, parse_strict_number, unquote
from weighbridge.operators.joins import lookup_join
from weighbridge.operators.lines import (
    select_matching_fields,
    extract_file_headers,
    matching_column_positions,
    extract_named_columns,
    part_number,
    parse_typed_records,
    write_per_file,
)
from weighbridge.operators.reshape import union_with_source
from weighbridge.sources.delimited import write_delimited
from weighbridge.sources.files import Folder
from weighbridge.sources.keyed import BatchLog, KeyedTable
from weighbridge.sources.outputs import Output
from weighbridge.sources.schemas import HOUSEHOLD_LINES, HOUSEHOLDS
from weighbridge.sources.tables import read_table
from weighbridge.sources.text_lines import read_lines
from weighbridge.workspace import checkpoint, measure, store

# Matches the column names of the home ID and the replicate weights.
WEIGHT_COLUMN_PATTERN = "DOEID|BRR"

LOAD_SCHEMA = HOUSEHOLDS.only(
    "doeid", "regionc", "heathome", "temphome", "tempgone", "tempnite", "nweight"
)

_RECENCY_COLUMNS = ("received_at", "file_name", "line_no")
_CURRENT_HOMES_SCHEMA = (
    "doeid bigint, received_at timestamp_ntz, file_name string, line_no bigint,"
    " temphome double, nweight double, n_versions bigint"
)

# The ledger has one row per 64-line page of a file, with a bitmask of the lines already merged.
_LEDGER_SCHEMA = (
    "file_name string, page bigint, line_bits bigint, received_at timestamp_ntz"
)
_LEDGER_KEYS = ["file_name", "page"]
_IS_NEW = "(line_bits & ~coalesce(merged_bits, 0)) != 0"
_IS_PENDING = f"{_IS_NEW} OR received_at > merged_at"


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines from the ``household_lines`` directory, falling back to the table of the same name."""
    folder = Folder(spark, data_dir)
    if folder.has(HOUSEHOLD_LINES.name):
        return read_lines(spark, folder.child(HOUSEHOLD_LINES.name))
    return read_table(spark, data_dir, HOUSEHOLD_LINES)


def file_column_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = WEIGHT_COLUMN_PATTERN,
) -> DataFrame:
    """List each file's column names and positions, flagging the names that contain a match for ``pattern``.

    Writes ``column_catalog`` with each file's ``names``, one per line, and its matching
    ``positions`` as a comma-separated list.
    """
    headers = extract_file_headers(read_deliveries(spark, data_dir))
    catalog = headers.selectExpr(
        "file_name", "posexplode(names) AS (place, col_name)"
    ).select(
        "file_name",
        F.expr("place + 1 AS col_no"),
        "col_name",
        F.col("col_name").rlike(pattern).alias("selected"),
    )
    positions = F.array_join(
        matching_column_positions(pattern).cast("array<string>"), ","
    )
    with Output(spark, output_dir, "column_catalog").new_version() as path:
        write_per_file(
            catalog.selectExpr("file_name", "col_no AS line_no", "col_name AS text"),
            f"{path}/names",
        )
        write_delimited(
            headers.select("file_name", positions.alias("positions")),
            f"{path}/positions",
        )
    return catalog


def replicate_weight_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = WEIGHT_COLUMN_PATTERN,
) -> DataFrame:
    """From each valid line, extract the fields whose column names contain a match for ``pattern``.

    Writes ``column_extract`` with each file's selected columns as CSV, with a header in every part file.
    """
    selected_df = store(
        select_matching_fields(read_deliveries(spark, data_dir), pattern)
    )
    # Quote a single empty field so it is not read back as a blank line.
    csv_lines = selected_df.selectExpr(
        "file_name",
        "line_no",
        """coalesce(nullif(array_join(kept, ','), ''), '""') AS text""",
    )
    later_parts = (
        selected_df.select("file_name", part_number(selected_df))
        .filter("part > 0")
        .distinct()
    )
    part_headers = later_parts.join(
        csv_lines.filter("line_no = 1").drop("line_no"), "file_name"
    )
    with Output(spark, output_dir, "column_extract").new_version() as path:
        write_per_file(csv_lines, path, part_headers)
    return selected_df.select(
        "file_name", "line_no", F.transform("kept", unquote).alias("kept_fields")
    )


def household_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the core variables from all files into one typed table, built once and then reused.

    Writes ``household_load`` in a single pass: valid rows go to the ``status=accepted`` partition,
    and all other lines go to ``status=rejected`` with their raw text and rejection reason.
    """

    def load(path: str) -> None:
        column_types = {
            name.upper(): data_type for name, data_type in LOAD_SCHEMA.columns.items()
        }
        (
            parse_typed_records(
                read_deliveries(spark, data_dir), column_types, key="DOEID"
            )
            .withColumn("line_text", F.expr("nvl2(reason, line_text, NULL)"))
            .withColumn("status", F.expr("nvl2(reason, 'rejected', 'accepted')"))
            .write.partitionBy("status")
            .parquet(path)
        )

    table_path = Output(spark, output_dir, "household_load").build_once(load)
    loaded_df = spark.read.schema(
        f"file_name string, line_no bigint, {LOAD_SCHEMA.ddl}, status string"
    ).parquet(table_path)
    return loaded_df.filter("status = 'accepted'").drop("status")


def household_release_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new deliveries into ``current_households`` and return the latest record for each home.

    A ledger tracks merged lines by file and line number and is committed atomically with the data,
    so each line is counted exactly once, even if replayed or delivered out of order. Redelivering
    a file only refreshes the timestamp of its lines. Lines that arrive before their header are
    not recorded; they are merged if delivered again once the header is available.
    """
    log = BatchLog(spark, output_dir, "current_households")
    homes = KeyedTable(log, ["doeid"], _CURRENT_HOMES_SCHEMA)
    ledger = KeyedTable(log, _LEDGER_KEYS, _LEDGER_SCHEMA, "merged_lines")
    known_headers = KeyedTable(
        log, ["file_name"], "file_name string, names array<string>", "headers"
    )

    lines = read_deliveries(spark, data_dir).selectExpr(
        "*",
        "shiftright(line_no, 6) AS page",
        "shiftleft(1L, int(line_no & 63)) AS line_bits",
    )
    incoming_pages = checkpoint(_build_ledger_entries(lines))
    # Prefer the stored header so a file keeps the schema used for its first merge.
    all_headers = union_with_source(
        {0: known_headers.look_up(incoming_pages), 1: extract_file_headers(lines)},
        "arrival",
    )
    headers = checkpoint(
        all_headers.groupBy("file_name").agg(
            F.min_by("names", "arrival").alias("names")
        )
    )
    merged_pages = ledger.look_up(incoming_pages).toDF(
        *_LEDGER_KEYS, "merged_bits", "merged_at"
    )
    pending_pages = measure(
        lookup_join(incoming_pages, headers.select("file_name"), ["file_name"], "inner")
        .join(merged_pages, _LEDGER_KEYS, "left")
        .filter(_IS_PENDING)
    )
    if pending_pages.n_rows:
        page_lookup = pending_pages._replace(
            df=pending_pages.df.drop("line_bits", "received_at")
        )
        pending_lines = lookup_join(
            lines, page_lookup, _LEDGER_KEYS, "inner", spread_by=["line_no"]
        ).filter(_IS_PENDING)
        with log.commit(log.next_batch()) as commit:
            homes.write(
                commit,
                _get_latest_per_home(_parse_records(pending_lines, headers)),
                _get_latest_per_home,
            )
            ledger.write(
                commit,
                pending_pages.df.select(*incoming_pages.columns),
                _build_ledger_entries,
            )
            known_headers.write(
                commit,
                headers.join(
                    pending_pages.df.filter("page = 0"), "file_name", "left_semi"
                ),
            )
    return homes.read().select(
        "doeid", "file_name", "line_no", "n_versions", "temphome", "nweight"
    )


def _build_ledger_entries(rows: DataFrame) -> DataFrame:
    pages = rows.groupBy(*_LEDGER_KEYS)
    return pages.agg(
        F.bit_or("line_bits").alias("line_bits"),
        F.max("received_at").alias("received_at"),
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return (
        extract_named_columns(lines, headers, ["DOEID", "TEMPHOME", "NWEIGHT"])
        .filter("reason IS NULL")
        .select(
            parse_record_id(F.col("DOEID")).alias("doeid"),
            *_RECENCY_COLUMNS,
            *(
                parse_strict_number(F.col(name), "double").alias(name.lower())
                for name in ("TEMPHOME", "NWEIGHT")
            ),
            F.expr(f"bigint({_IS_NEW}) AS n_versions"),
        )
        .filter("doeid IS NOT NULL")
    )


def _get_latest_per_home(records: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_RECENCY_COLUMNS, "temphome", "nweight")).alias("latest")
    homes = records.groupBy("doeid").agg(
        latest, F.sum("n_versions").alias("n_versions")
    )
    return homes.select("doeid", "latest.*", "n_versions")
