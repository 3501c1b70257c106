"""Read raw text files into a DataFrame of numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.joins import lookup_join
from weighbridge.sources.files import Folder
from weighbridge.workspace import checkpoint


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as ``file_name``, ``line_no`` (1-based), ``line_text`` and ``received_at``.

    File names are relative to ``path``, and ``received_at`` is the file's modification time.
    Large files are split into blocks across tasks, so a line number is the position within the block plus
    the line count of the preceding blocks. The scan is checkpointed so both are computed from the same blocks.
    """
    relative_path = F.substring(
        "_metadata.file_path", len(Folder(spark, path).uri()) + 2, 1 << 20
    )
    lines_df = checkpoint(
        spark.read.text(path, recursiveFileLookup=True).select(
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
                "file_name"
            ),
            F.expr("_metadata.file_block_start AS block"),
            F.expr("monotonically_increasing_id() AS place"),
            F.expr("value AS line_text"),
            F.expr(
                "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at"
            ),
        )
    )
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.expr("count(1) AS n"), F.expr("max(place) AS last_place"))
        .selectExpr(
            "file_name",
            "block",
            "sum(n) OVER (PARTITION BY file_name ORDER BY block) - last_place AS shift",
        )
    )
    joined_df = lookup_join(
        lines_df, block_offsets_df, ["file_name", "block"], spread_by=["place"]
    )
    return joined_df.selectExpr(
        "file_name", "place + shift AS line_no", "line_text", "received_at"
    )
