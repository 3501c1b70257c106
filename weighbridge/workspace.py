"""Helpers for materializing intermediate data on shared cluster storage, where it survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from weighbridge.functions.names import quoted
from weighbridge.session import get_broadcast_threshold
from weighbridge.sources.files import Folder

_SINGLE_PARTITION_MAX_BYTES = 1 << 20
# Tables written by the current step of ``materialize_steps``.
_WRITTEN_TABLES: ContextVar[list[tuple[Folder, str]]] = ContextVar("written")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    # Spark writes checkpoints to a subdirectory of the configured directory.
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or (sc.getCheckpointDir() or "").rpartition("/")[0]
    )
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="weighbridge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new directory on shared storage."""
    root = (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/weighbridge-{uuid.uuid4().hex}"
    )
    return f"{root}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet directory, deleted on application exit, and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has accurate size
    statistics. A checkpoint inherits Spark's size estimate, which every join in a loop multiplies.
    """
    spark = df.sparkSession
    folder = Folder(spark, shared_folder(spark))
    name = f"weighbridge-{uuid.uuid4().hex}"
    df.write.parquet(folder.child(name))
    folder.remove_at_exit(name)
    _WRITTEN_TABLES.get([]).append((folder, name))
    return spark.read.schema(df.schema).parquet(folder.child(name))


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each step to the materialized result of the previous one, and return the final result.

    Once a result is written, the previous result and the step's intermediate tables are deleted,
    so a long chain needs no more storage than its largest step. The input ``df`` is never deleted,
    and a failed step's inputs and outputs are left in place.
    """
    previous_tables: list[tuple[Folder, str]] = []
    for step in steps:
        token = _WRITTEN_TABLES.set(written_tables := [])
        try:
            df = store(step(df))
        finally:
            _WRITTEN_TABLES.reset(token)
        for folder, name in [*previous_tables, *written_tables[:-1]]:
            folder.remove(name)
        previous_tables = written_tables[-1:]
    return df


class SizeEstimate(NamedTuple):
    df: DataFrame
    n_rows: int
    n_bytes: int


def measure(
    df: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> SizeEstimate:
    """Checkpoint or :func:`store` ``df``, counting rows and estimating uncompressed size in the same pass."""
    observation = Observation()
    row_size_expr = " + ".join(["8L", *map(_field_size_expr, df.schema)])
    materialized_df = keep(
        df.observe(
            observation,
            F.expr("count(1) AS n_rows"),
            F.expr(f"sum({row_size_expr}) AS n_bytes"),
        )
    )
    metrics = observation.get
    return SizeEstimate(materialized_df, metrics["n_rows"], metrics["n_bytes"] or 0)


def checkpoint_aggregate(summary: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for downstream steps.

    A very small result is coalesced to one partition so that those steps need no shuffles.
    A larger one keeps its partitioning.
    """
    summary, _, n_bytes = measure(summary)
    return (
        summary.coalesce(1)
        if n_bytes
        <= min(
            _SINGLE_PARTITION_MAX_BYTES, get_broadcast_threshold(summary.sparkSession)
        )
        else summary
    )


def _field_size_expr(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # An 8-byte element takes at least two characters of JSON.
        return f"32L + 4L * coalesce(octet_length(to_json({name})), 0)"
    return "8L"
