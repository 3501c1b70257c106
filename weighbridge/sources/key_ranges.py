"""Cover any number of batch keys with a bounded number of ranges for Parquet page skipping.

In a small batch, each key gets its own range. Larger batches are grouped by the longest key prefix that
stays within the limit. Adjacent keys then share a few ranges while an outlier still gets its own, so a
few late-arriving rows among many recent ones do not force a scan of everything in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

_MAX_INTEGER_LENGTH = 20
_PREFIX_LENGTHS = (*range(1, _MAX_INTEGER_LENGTH), 24, 32, 48, 64)


class KeyRange(NamedTuple):
    """An inclusive key range within one partition. Bounds are hex-encoded strings; None represents the null key."""

    part: int
    low: str | None
    high: str | None

    def condition(self, column: str, dtype: str) -> str:
        """Return the SQL predicate for this range. A single key uses equality, since only that checks the Bloom filter."""
        if self.low is None:
            return f"{column} IS NULL"
        low, high = (
            f"CAST(string(X'{bound}') AS {dtype})" for bound in (self.low, self.high)
        )
        return (
            f"{column} = {low}"
            if low == high
            else f"({column} >= {low} AND {column} <= {high})"
        )


def build_key_ranges(
    keys_df: DataFrame, limit: int, by_prefix: bool = True
) -> list[KeyRange]:
    """Return ranges, sorted by partition, such that each row's ``part`` and ``key`` fall in exactly one.

    Returns at most ``limit`` ranges where possible. If no grouping fits, or ``by_prefix`` is false and
    there are too many keys, each partition gets one range for its non-null keys and one for null.
    """

    def aggregate_ranges(grouping: Column) -> DataFrame:
        bounds = (F.hex(agg_fn("key").cast("string")) for agg_fn in (F.min, F.max))
        return (
            keys_df.groupBy("part", grouping.alias("group")).agg(*bounds).drop("group")
        )

    for grouping in (
        _candidate_groupings(keys_df, limit) if by_prefix else [F.col("key")]
    ):
        if len(range_rows := aggregate_ranges(grouping).take(limit + 1)) <= limit:
            break
    else:
        range_rows = aggregate_ranges(F.isnull("key")).collect()
    return sorted(
        map(KeyRange._make, range_rows),
        key=lambda key_range: (key_range.part, key_range.low or ""),
    )


def _candidate_groupings(keys_df: DataFrame, limit: int) -> Iterator[Column]:
    """Yield grouping expressions that may fit within ``limit``, finest first. Each produces non-overlapping ranges."""
    yield F.col("key")
    dtype = keys_df.schema["key"].dataType
    key_str = F.col("key").cast("string")
    if isinstance(dtype, IntegralType):
        key_str = F.lpad(key_str, _MAX_INTEGER_LENGTH, " ")
    elif not isinstance(dtype, (StringType, DateType)):
        return
    prefixes_df = keys_df.select(
        "part",
        key_str.alias("text"),
        F.explode(F.lit(list(_PREFIX_LENGTHS))).alias("length"),
    )
    counts_df = prefixes_df.groupBy("length").agg(
        F.expr("approx_count_distinct(xxhash64(part, left(text, length))) AS n")
    )
    for length in sorted(
        (length for length, n in counts_df.collect() if n <= limit), reverse=True
    ):
        yield key_str.substr(1, length)
