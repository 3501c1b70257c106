"""Null-safe joins with support for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, quoted_list
from weighbridge.session import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    get_max_task_rows,
)
from weighbridge.validation import require_choice, require_group_columns
from weighbridge.workspace import SizeEstimate, measure


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that null keys match each other, keeping the key columns from the left side."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizeEstimate,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup`` using a null-safe join.

    The lookup table is materialized and measured first. A small one is broadcast to avoid
    shuffling ``df``. A large one is joined with :func:`salted_join`.
    """
    require_group_columns(df, on)
    require_choice("how", how, ("left", "inner"))
    spark = df.sparkSession
    lookup, _, n_bytes = lookup if isinstance(lookup, SizeEstimate) else measure(lookup)
    if n_bytes <= get_broadcast_threshold(spark):
        return null_safe_join(df, F.broadcast(lookup), on, how)
    # If each lookup partition fits in memory, use a shuffle hash join to avoid sorting.
    use_hash_join = n_bytes <= get_broadcast_threshold(spark) * get_shuffle_partitions(
        spark
    )
    return salted_join(df, lookup, on, how, spread_by=spread_by, hashed=use_hash_join)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    hashed: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``df`` in proportion to its row count.

    ``spread_by`` lists columns that distinguish rows with the same key (default: all columns).
    Hashing them instead of using a random salt keeps task retries deterministic. ``df`` is read twice.
    """
    spread_by = spread_by or df.columns
    salt_counts = F.broadcast(
        sample_for_skew(df, on, spread_by)
        .groupBy(*on)
        .agg(F.expr("count(1) AS _salts"))
    )
    salt_sql = f"pmod(xxhash64('salt', {quoted_list(spread_by)}), coalesce(_salts, 1))"
    explode_salts_sql = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    df, lookup = (
        null_safe_join(side, salt_counts, on)
        .withColumn("_salt", F.expr(expression))
        .drop("_salts")
        for side, expression in ((df, salt_sql), (lookup, explode_salts_sql))
    )
    return null_safe_join(
        df, lookup.hint("shuffle_hash") if hashed else lookup, [*on, "_salt"], how
    ).drop("_salt")


def get_skew_sample_size(spark: SparkSession) -> int:
    """Return the maximum number of rows in a skew sample, enough for several splits per shuffle partition."""
    return min(max(8 * get_shuffle_partitions(spark), 255), 65535)


def sample_for_skew(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` for a uniform sample of at most :func:`get_skew_sample_size` rows.

    The sample detects data skew and only affects how work is partitioned. Rows are hashed on
    ``columns`` and ``id_columns`` into a fixed number of buckets, and each bucket keeps the row with
    the lowest hash. This bounds the size without a prior count and makes the sample deterministic.
    """
    spark = df.sparkSession
    # Groups far smaller than a task need not be detected, so most rows are filtered out at the scan.
    stride = max(1, get_max_task_rows(spark) // 1000)
    return (
        df.selectExpr(
            f"xxhash64({quoted_list([*columns, *id_columns])}) AS _hash",
            *map(quoted, columns),
        )
        .filter(f"pmod(_hash, {stride}) = 0")
        .groupBy(F.expr(f"pmod(_hash DIV {stride}, {get_skew_sample_size(spark)})"))
        .agg(F.expr(f"min(struct(_hash, {quoted_list(columns)})) AS _row"))
        .select(*(f"_row.{quoted(name)}" for name in columns))
    )
