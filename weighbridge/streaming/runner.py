"""Helpers for running streaming queries into stored tables, plus shared stateful deduplication."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.sources.files import Folder
from weighbridge.sources.footers import (
    IncrementalSchemaValidator,
    require_stored_columns,
)
from weighbridge.sources.outputs import Output
from weighbridge.sources.schemas import TableSchema
from weighbridge.sources.tables import stream_table

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup, or one query could restore another's overrides as the session's original config.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options for a streaming query.

    By default the query processes all available files and stops; rerun it to ingest new ones.
    If ``every`` is set to an interval such as ``"1 minute"``, it polls for files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = Pace()


class Feed:
    """Input tables of a streaming query. A file missing a declared column fails the query before it is ingested."""

    def __init__(self, spark: SparkSession, data_dir: str, pace: Pace):
        self.spark = spark
        self.data_dir = data_dir
        self.pace = pace
        self._checks: list[IncrementalSchemaValidator] = []

    def read(self, table: TableSchema) -> DataFrame:
        folder = Folder(self.spark, self.data_dir)
        require_stored_columns(self.spark, folder, table)
        self._checks.append(IncrementalSchemaValidator(self.spark, folder, table))
        return stream_table(self.spark, self.data_dir, table, self.pace.files_per_batch)

    def check_new_files(self) -> None:
        for validator in self._checks:
            validator()


def run(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output: Output,
    source: Feed,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass each micro-batch to ``write_batch``, checkpointing offsets and state alongside the output.

    On restart Spark can replay the last batch with the same batch ID, so ``write_batch`` must be
    idempotent to guarantee exactly-once processing. ``settings`` apply to this query only.
    """

    def validate_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        source.check_new_files()
        write_batch(batch_df, batch_id)

    # An availableNow query only reads files present at startup, so it needs no per-batch validation.
    interval = source.pace.every
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(validate_and_write_batch if interval else write_batch)
    )
    with _QUERY_START_LOCK, _override_conf(stream.sparkSession, settings or {}):
        query = writer.start(checkpointLocation=output.folder.child("checkpoint"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for state that grows with the input: on-disk RocksDB, unless the session overrides it."""
    return {
        key: spark.conf.get(key, None) or value
        for key, value in _ROCKSDB_STATE_CONF.items()
    }


def get_state_partition_conf(n_partitions: int | None) -> dict[str, str]:
    """Return the config for a query's state partition count, if given. The count is fixed by the first run."""
    return {"spark.sql.shuffle.partitions": str(n_partitions)} if n_partitions else {}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A query copies it at startup, so it can be restored right after."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it, however late.

    Requires update mode. ``dropDuplicates`` would shuffle every duplicate of a row to one task,
    whereas an aggregation combines them before the shuffle. All rows in a batch share its
    timestamp, which is preserved on replay, so a row is new if and only if it has been seen at a
    single timestamp.
    """
    return (
        stream.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.expr("min(_seen) = max(_seen) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
