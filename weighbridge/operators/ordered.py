"""Order-dependent work within groups of any size.

A plain window sends a whole group to one task. Here a bounded probe of the table supplies
*fences*: actual rows that cut each large group into slices of similar size. Windows then run
per slice, and what crosses a fence is put back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.names import quoted, quoted_list
from weighbridge.operators.joins import (
    null_safe_join,
    sample_for_skew,
    get_skew_sample_size,
)
from weighbridge.session import get_max_task_rows
from weighbridge.validation import require_group_columns
from weighbridge.workspace import measure


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` for each numeric column: its value in the group's preceding row, else 0.

    ``order`` must identify a row within its group. A slice ends with its fence, so the row
    before a slice's first is that earlier fence itself, and one shuffle is all it takes.
    """
    require_group_columns(df, by)
    # Rows are sorted by the first key's leading bytes; a hash tells groups apart where similar names would not.
    window = f"PARTITION BY _slice_hash, {quoted_list(by)}, _slice ORDER BY {quoted_list(order)}"
    at_fence = [
        f"if(_slice > 0, _fence.{quoted(name)}, 0) AS _at_fence_{i}"
        for i, name in enumerate(columns)
    ]
    previous = [
        f"lag({quoted(name)}, 1, _at_fence_{i}) OVER ({window}) AS {quoted(name + '_before')}"
        for i, name in enumerate(columns)
    ]
    return (
        _with_slices(df, by, order, columns)
        .selectExpr(
            "*", f"xxhash64({quoted_list(by)}, _slice) AS _slice_hash", *at_fence
        )
        .selectExpr(*map(quoted, df.columns), *previous)
    )


def with_neighbours(
    df: DataFrame, by: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``<column>_before`` and ``<column>_after``: its values in the group's adjacent rows, null at the ends.

    ``order`` must identify a row within its group. ``df`` is read several times, but shuffled once.
    """
    require_group_columns(df, by)
    sliced = _with_slices(df, by, order, [column])
    value = quoted(column)
    # A slice is followed by another only at a fence, so there are no more of these than rows of the probe.
    openings = (
        sliced.filter("_slice > 0")
        .groupBy(*by, F.expr("_slice - 1 AS _slice"))
        .agg(F.expr(f"min_by({value}, struct({quoted_list(order)})) AS _next_opening"))
    )
    window = f"PARTITION BY _slice_hash, {quoted_list(by)}, _slice ORDER BY {quoted_list(order)}"
    return (
        null_safe_join(sliced, F.broadcast(openings), [*by, "_slice"])
        .selectExpr(
            "*",
            f"xxhash64({quoted_list(by)}, _slice) AS _slice_hash",
            f"_fence.{value} AS _at_fence",
        )
        .selectExpr(
            *map(quoted, df.columns),
            f"lag({value}, 1, _at_fence) OVER ({window}) AS {quoted(column + '_before')}",
            f"lead({value}, 1, _next_opening) OVER ({window}) AS {quoted(column + '_after')}",
        )
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_so_far`` (this row included) and ``<column>_in_all`` for each column.

    ``order`` must identify a row within its group, and the columns must not be null. Meant for
    aggregated input: it is checkpointed, and sliced only if it proves too large for one task.
    """
    require_group_columns(df, by)
    df, n_rows, _ = measure(df)
    if n_rows <= get_max_task_rows(df.sparkSession):
        return df.selectExpr("*", *_running_sum_exprs(by, order, columns))

    sliced = _with_slices(df, by, order, ())
    slices = f"PARTITION BY {quoted_list(by)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    # Only groups with a fence appear, so there are at most two rows per row of the probe.
    offsets = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(f"_sum_{i}") for i, name in enumerate(columns)))
        .selectExpr(
            *map(quoted, [*by, "_slice"]),
            *(
                f"sum(_sum_{i}) OVER ({slices} 1 PRECEDING) AS _before_{i}"
                for i in range(len(columns))
            ),
            *(
                f"sum(_sum_{i}) OVER ({slices} UNBOUNDED FOLLOWING) AS _all_{i}"
                for i in range(len(columns))
            ),
        )
    )
    within = sliced.selectExpr(
        "*", *_running_sum_exprs([*by, "_slice"], order, columns)
    )
    whole = []
    for i, name in enumerate(columns):
        so_far = quoted(f"{name}_so_far")
        in_all = quoted(f"{name}_in_all")
        whole += [
            f"coalesce(_before_{i}, 0) + {so_far} AS {so_far}",
            f"coalesce(_all_{i}, {in_all}) AS {in_all}",
        ]
    return null_safe_join(within, F.broadcast(offsets), [*by, "_slice"]).selectExpr(
        *map(quoted, df.columns), *whole
    )


def _running_sum_exprs(
    by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> list[str]:
    window = f"PARTITION BY {quoted_list(by)} ORDER BY {quoted_list(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return [
        f"sum({quoted(name)}) OVER ({window} {end}) AS {quoted(name + suffix)}"
        for name in columns
        for suffix, end in (
            ("_so_far", "CURRENT ROW"),
            ("_in_all", "UNBOUNDED FOLLOWING"),
        )
    ]


def _with_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the number of the group's fences before the row, and ``_fence``, the last of them.

    Both are null in a group without fences. The fences are rows of the probe, so their number
    is bounded and they can be broadcast.
    """
    fence = f"struct(struct({quoted_list(order)}) AS _place{''.join(', ' + quoted(name) for name in carried)})"
    fences = (
        sample_for_skew(df, list(dict.fromkeys([*by, *order, *carried])), ())
        .groupBy(*by)
        .agg(F.expr(f"sort_array(collect_list({fence})) AS _fences"))
    )
    # A binary search, unrolled so that it compiles into the stage of the join.
    found, search = "if(_fences IS NULL, NULL, 0)", []
    for bit in reversed(range(get_skew_sample_size(df.sparkSession).bit_length())):
        passed = f"get(_fences, {found} + {2**bit - 1})._place < struct({quoted_list(order)})"
        search.append(f"{found} + if({passed}, {2**bit}, 0) AS _found_{bit}")
        found = f"_found_{bit}"
    return (
        null_safe_join(df, F.broadcast(fences), by)
        .selectExpr("*", *search)
        .selectExpr(
            *map(quoted, df.columns),
            f"{found} AS _slice",
            f"get(_fences, {found} - 1) AS _fence",
        )
    )
