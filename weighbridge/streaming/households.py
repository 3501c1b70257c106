"""Streaming line-by-line ingestion of household files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.parsing import parse_csv_field, parse_record_id
from weighbridge.operators.joins import lookup_join
from weighbridge.operators.lines import parse_header_names, split_lines, values_at
from weighbridge.operators.reshape import union_with_source
from weighbridge.sources.keyed import BatchLog, KeyedTable
from weighbridge.sources.schemas import HOUSEHOLD_LINES
from weighbridge.streaming.runner import CATCH_UP, Feed, Pace, run
from weighbridge.workspace import checkpoint

_LINE_COLUMNS = ("file_name", "line_no", "line_text")
_LINE_LOG_SCHEMA = "file_name string, line_no bigint, line_text string, reason string, record map<string, string>"
_FILES_SCHEMA = "file_name string, header string, waiting_in array<string>"


def stream_household_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Store valid lines exactly once, quarantine the rest with a reason, and count both per file.

    A line is valid if it is correctly quoted, its fields match the header, and it has a parseable
    ``DOEID``. Use :class:`IngestLog` to read the stored lines.
    """
    log = IngestLog(spark, output_dir)
    source = Feed(spark, data_dir, pace)
    lines = source.read(HOUSEHOLD_LINES.only(*_LINE_COLUMNS))
    run(lines, "append", log.take_in, log.output, source)
    return log.counts()


class IngestLog:
    """Append-only log of all ingested lines, stored in ``household_ingest``.

    Each micro-batch is a single write partitioned by status: ``header``, ``accepted``, ``rejected``
    or ``waiting``. Waiting lines arrived before their header and are validated in the batch that
    contains it. A keyed table tracks each file's header or, until it arrives, the batches with the
    file's waiting lines, so a batch only reads the log for waiting lines it can now validate.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self._batches = BatchLog(spark, output_dir, "household_ingest", keep_all=True)
        self.output = self._batches.output
        self._files = KeyedTable(self._batches, ["file_name"], _FILES_SCHEMA, "files")

    def accepted(self) -> DataFrame:
        """Return each valid line once, with a ``record`` map of column name to value (null if missing)."""
        return self._logged("accepted").select("file_name", "line_no", "record")

    def rejected(self) -> DataFrame:
        """Return rejected lines with their ``reason``, which is ``no_header`` until the header arrives."""
        files_with_header = self._logged("header").selectExpr(
            "file_name", "true AS headed"
        )
        waiting_lines = lookup_join(
            self._logged("waiting"),
            files_with_header,
            ["file_name"],
            spread_by=["line_no"],
        )
        headerless_lines = waiting_lines.filter("headed IS NULL").drop("headed")
        return (
            self._logged("rejected")
            .unionByName(headerless_lines)
            .select(*_LINE_COLUMNS, "reason")
        )

    def counts(self) -> DataFrame:
        """Return the total, accepted and rejected line counts per file."""
        n_rejected_expr = "if(bool_or(status = 'header'), count_if(status = 'rejected'), count_if(status = 'waiting'))"
        return (
            union_with_source(
                {
                    status: self._logged(status)
                    for status in ("header", "accepted", "rejected", "waiting")
                },
                "status",
            )
            .groupBy("file_name")
            .agg(
                F.expr("count_if(status = 'accepted') AS n_accepted"),
                F.expr(f"{n_rejected_expr} AS n_rejected"),
            )
            .selectExpr(
                "file_name",
                "n_accepted + n_rejected AS n_lines",
                "n_accepted",
                "n_rejected",
            )
        )

    def take_in(self, lines: DataFrame, batch_id: int) -> None:
        """Validate and write a micro-batch, along with any waiting lines whose header it contains."""
        if self._batches.is_applied(batch_id):
            return
        batch_files = checkpoint(
            lines.groupBy("file_name").agg(
                F.expr("max(if(line_no = 1, line_text, NULL)) AS header")
            )
        )
        stored_files = self._files.look_up(batch_files).withColumnRenamed(
            "header", "earlier"
        )
        files = checkpoint(
            batch_files.join(stored_files, "file_name", "left").selectExpr(
                "file_name",
                "coalesce(earlier, header) AS header",
                "coalesce(waiting_in, array()) AS waiting_in",
            )
        )
        files_with_header = files.filter("header IS NOT NULL")
        if (
            versions := files_with_header.select(F.explode("waiting_in"))
            .distinct()
            .collect()
        ):
            paths = [
                self.output.folder.child(f"{version}/lines/status=waiting")
                for (version,) in versions
            ]
            unblocked_files = files_with_header.filter("size(waiting_in) > 0").select(
                "file_name"
            )
            waiting_lines = self._read(paths).select(*_LINE_COLUMNS)
            lines = lines.unionByName(
                lookup_join(
                    waiting_lines,
                    unblocked_files,
                    ["file_name"],
                    "inner",
                    spread_by=["line_no"],
                )
            )
        with self._batches.commit(batch_id) as commit:
            validated_lines = _checked(
                lines, files_with_header.withColumnRenamed("header", "line_text")
            )
            validated_lines.write.partitionBy("status").parquet(f"{commit.path}/lines")
            waiting_in = F.when(
                F.isnull("header"), F.array_append("waiting_in", commit.version)
            ).otherwise(F.array())
            self._files.write(commit, files.withColumn("waiting_in", waiting_in))

    def _logged(self, status: str) -> DataFrame:
        return self._read(self.output.finished_parts(f"lines/status={status}"))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(_LINE_LOG_SCHEMA).parquet(*paths)


def _checked(lines: DataFrame, headers: DataFrame) -> DataFrame:
    header_layout = {
        "headed": F.lit(True),
        "id_place": F.expr("int(array_position(names, 'DOEID')) - 1"),
        "keys": F.expr("array_distinct(names)"),
        "places": F.expr(
            "transform(array_distinct(names), name -> int(array_position(names, name)) - 1)"
        ),
    }
    has_id = parse_record_id(
        parse_csv_field(F.expr("get(fields, id_place)"))
    ).isNotNull()
    reason = F.coalesce(
        "reason",
        F.when(F.expr("id_place < 0"), "no_DOEID_column").when(
            ~has_id, "unreadable_DOEID"
        ),
    )
    status_expr = """
        CASE WHEN line_no = 1 THEN 'header'
             WHEN headed IS NULL THEN 'waiting'
             WHEN reason IS NULL THEN 'accepted'
             ELSE 'rejected'
        END
    """
    record = F.map_from_arrays("keys", values_at("places"))
    is_accepted = F.col("status") == "accepted"
    return (
        split_lines(
            lines, headers.select("file_name", parse_header_names()), header_layout
        )
        .withColumn("reason", reason)
        .withColumn("status", F.expr(status_expr))
        .select(
            "file_name",
            "line_no",
            F.when(~is_accepted, F.col("line_text")).alias("line_text"),
            F.expr("if(status = 'header', NULL, reason) AS reason"),
            F.when(is_accepted, record).alias("record"),
            "status",
        )
    )
