"""SparkSession defaults and the two size thresholds used to select execution strategies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.weighbridge.broadcastBytes"
TASK_ROWS_KEY = "spark.weighbridge.taskRows"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep batches from a 200-column weight file small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # One report compiles about 70 classes; the default of 100 entries would evict them before the next job.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs milliseconds per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. All jobs also run on a caller-provided session."""
    builder = SparkSession.builder.appName("weighbridge").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may process before the group is split."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))
