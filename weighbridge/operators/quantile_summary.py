"""Approximate weighted quantiles using mergeable sketches with a bounded rank error.

A group's sketch is a short list of weighted values, so it has the same form as the input records.
Compaction divides the cumulative weight into equal bins and merges the values that end in the same
bin into the smallest of them. This moves less than one bin of weight across any threshold. Errors
from separate sketches sum to one bin of their combined weight, and each further compaction adds
one more bin.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted
from weighbridge.operators.weighted import weighted_quantiles
from weighbridge.session import get_shuffle_partitions, get_max_task_rows
from weighbridge.validation import (
    require_group_columns,
    require_numeric,
    require_unreserved,
)

# Sketches are compacted per block of records, per partition, and per bucket of partitions.
_MAX_COMPACTIONS = 3
_MAX_BUCKETS = 1024


def approximate_weighted_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    probabilities: Sequence[float],
    rank_error: float = 0.005,
) -> DataFrame:
    """Return each group's exact ``n`` and its ``quantiles``, which are observed values accurate to ``rank_error``."""
    sketch = build_quantile_sketch(df, by, value, weight, rank_error)
    histogram = sketch.groupBy(*by, "value").agg(
        F.sum("n").alias("n"), F.sum("weight").alias("weight")
    )
    return weighted_quantiles(histogram, by, "value", probabilities)


def build_quantile_sketch(
    df: DataFrame, by: Sequence[str], value: str, weight: str, rank_error: float
) -> DataFrame:
    """Summarise records with a non-null value and positive weight as rows of ``value``, ``weight`` and ``n``.

    Each task emits at most about ``3 / rank_error`` rows per group, regardless of its input size.
    """
    require_group_columns(df, by)
    require_numeric(df, [value, weight])
    require_unreserved(by, ["value", "weight", "n"])
    if not 0 < rank_error < 1:
        raise ValueError("rank_error must lie strictly between 0 and 1")
    keys = list(by)
    n_bins = math.ceil(_MAX_COMPACTIONS / rank_error)
    block_rows = get_max_task_rows(df.sparkSession)

    def compact(table: pa.Table) -> pa.Table:
        sort_keys = [(key, "ascending") for key in keys]
        table = table.sort_by([*sort_keys, ("value", "ascending")])
        groups = (
            table.group_by(keys)
            .aggregate([("weight", "sum"), ("weight", "count")])
            .sort_by(sort_keys)
        )
        group_idx = np.repeat(np.arange(len(groups)), groups["weight_count"].to_numpy())
        bin_idx = np.ceil(
            np.cumsum(
                table["weight"].to_numpy() / groups["weight_sum"].to_numpy()[group_idx]
            )
            * n_bins
        )
        bin_starts = np.flatnonzero(np.diff(bin_idx + group_idx, prepend=-1))
        merged = table.select([*keys, "value"]).take(bin_starts)
        for name in ("weight", "n"):
            merged = merged.append_column(
                name, pa.array(np.add.reduceat(table[name].to_numpy(), bin_starts))
            )
        return merged

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compacted, block = [], []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_rows:
                compacted = (
                    compacted
                    + compact(pa.Table.from_batches(block))
                    .cast(batch.schema)
                    .to_batches()
                )
                block = []
        if compacted or block:
            yield from compact(pa.Table.from_batches(compacted + block)).to_batches()

    points = df.selectExpr(
        *map(quoted, by),
        f"double({quoted(value)}) AS value",
        f"double({quoted(weight)}) AS weight",
        "1L AS n",
    ).filter("value IS NOT NULL AND weight > 0")
    bucket = F.spark_partition_id() % min(
        get_shuffle_partitions(df.sparkSession), _MAX_BUCKETS
    )
    return (
        points.mapInArrow(sketch_partition, points.schema)
        .withColumn("_bundle", bucket)
        .groupBy(*by, "_bundle")
        .applyInArrow(compact, points.schema)
    )
