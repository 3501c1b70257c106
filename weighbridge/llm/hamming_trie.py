"""Hamming-distance matching of 64-bit fingerprints using a self-join of binary tries.

Trie nodes are traversed in pairs. Each step at which the two nodes take different branches adds
an error, and the pair is pruned as soon as its errors exceed the budget.

The budget can start at zero. Split the bits into ``k + 1`` cyclic blocks: if two fingerprints
differ in at most ``k`` bits, then from some starting block the first ``j`` blocks contain fewer than
``j`` errors, for every ``j`` (the cycle lemma). One trie is therefore built per starting block, and
each allows one more error per block traversed. No match is missed, and the upper levels, where
almost no node pairs could otherwise be pruned, reduce to a plain shuffle by prefix.

A trie is represented by its sorted keys: a node is the range of keys with a common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.llm.batches import sizes_to_offsets
from weighbridge.operators.joins import lookup_join
from weighbridge.session import get_max_task_rows
from weighbridge.workspace import measure, store

BITS = 64
# Key of a node pair: the trie, the lower of the two prefixes, and the XOR of the prefixes.
_PAIR_COLUMNS = ["trie", "low", "differing"]
_LEVELS_PER_SHUFFLE = 4
_PAIR_BATCH_SIZE = 1 << 16


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) that cluster fingerprints by Hamming distance.

    The connected components are exactly those formed by linking all pairs within ``max_distance`` bits.
    The ``fingerprint`` column must hold distinct values. Each task reduces its matching pairs to a
    spanning forest, so the edge count of a dense cluster is linear in its size.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    rotations = [
        block * BITS // (max_distance + 1) for block in range(max_distance + 1)
    ]
    rotated = [
        F.expr(
            f"shiftleft(fingerprint, {n}) | shiftrightunsigned(fingerprint, {-n % BITS})"
        )
        for n in rotations
    ]
    keys = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*rotated)).alias("trie", "key")
    )
    return (
        _partition_node_pairs(keys, max_distance)
        .select(
            *(
                F.col(name).cast("long")
                for name in [*_PAIR_COLUMNS, "in_low", "key", "fingerprint"]
            )
        )
        .repartition(*_PAIR_COLUMNS)
        .sortWithinPartitions(*_PAIR_COLUMNS, "key")
        .mapInArrow(
            partial(_link_partition, max_distance=max_distance),
            "node long, parent long",
        )
    )


def _block_bits(max_distance: int) -> int:
    return BITS // (max_distance + 1)


def _error_budget(depth: int, max_distance: int) -> int:
    """Return the number of errors allowed in the first ``depth`` bits."""
    return min((depth - 1) // _block_bits(max_distance), max_distance)


def _partition_node_pairs(keys: DataFrame, max_distance: int) -> DataFrame:
    """Split oversized node pairs by repeated shuffles until each fits in a task. Return one row per pair and key."""
    max_rows = max(get_max_task_rows(keys.sparkSession), 2)
    members = keys.withColumn("differing", F.lit(0).cast("long"))
    depth = _block_bits(max_distance)
    small_pairs = []
    while True:
        prefix = F.shiftleft(F.shiftright("key", BITS - depth), BITS - depth)
        low = F.least(prefix, prefix.bitwiseXOR(F.col("differing")))
        members = members.withColumns({"low": low, "in_low": prefix == low})
        sizes = members.groupBy(*_PAIR_COLUMNS).agg(
            F.expr("count(1) AS n"),
            F.expr("differing = 0 OR min(in_low) != max(in_low) AS both_exist"),
        )
        oversized_pairs = measure(sizes.filter(F.col("n") > max_rows).drop("n"))
        if not oversized_pairs.n_rows:
            return reduce(DataFrame.unionByName, small_pairs, members)
        flagged = lookup_join(
            members, oversized_pairs, _PAIR_COLUMNS, spread_by=["key"]
        )
        small_pairs.append(flagged.filter("both_exist IS NULL").drop("both_exist"))
        levels = min(_LEVELS_PER_SHUFFLE, BITS - depth)
        depth += levels
        members = store(
            flagged.filter("both_exist")
            .withColumn("flips", F.expr(f"explode(sequence(0L, {(1 << levels) - 1}))"))
            .selectExpr(
                *keys.columns,
                f"differing | shiftleft(flips, {BITS - depth}) AS differing",
            )
            .filter(F.bit_count("differing") <= _error_budget(depth, max_distance))
        )


def _link_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_pair(batches):
        _, _, differing, in_low, keys, fingerprints = rows
        start = _pair_starts(rows)
        stop = np.append(start[1:], len(keys))
        middle = start + np.add.reduceat(in_low, start)
        pairs = np.stack(
            [
                start,
                middle,
                np.where(differing[start] == 0, start, middle),
                stop,
                np.zeros_like(start),
            ]
        )
        values, value_idx = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(values))
        for left, right in _find_close_keys(keys.view(np.uint64), pairs, max_distance):
            _union_sets(roots, value_idx[left], value_idx[right])
        has_parent = values != values[roots]
        yield pa.record_batch(
            {"node": values[has_parent], "parent": values[roots][has_parent]}
        )


def _pair_starts(rows: np.ndarray) -> np.ndarray:
    pair_keys = rows[: len(_PAIR_COLUMNS)]
    return np.flatnonzero(
        np.append(True, (pair_keys[:, 1:] != pair_keys[:, :-1]).any(axis=0))
    )


def _rebatch_by_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the stacked columns of sorted batches, regrouped so that no node pair spans two batches."""
    buffered = []
    for batch in batches:
        rows = np.hstack(
            [*buffered, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_start = _pair_starts(rows)[-1]
        buffered = [rows[:, last_start:]]
        if last_start:
            yield rows[:, :last_start]
    yield from buffered


def _find_close_keys(
    keys: np.ndarray, pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of keys within ``max_distance`` bits of each other under the given node pairs.

    Each column of ``pairs`` holds two key ranges and an error count. Traversal is depth-first, in
    batches of limited size, to bound memory usage.
    """
    stack = [(_block_bits(max_distance), pairs)]
    while stack:
        depth, pairs = stack.pop()
        left, left_stop, right, right_stop, _ = pairs
        # Two single-key nodes cannot branch further, so one comparison covers their remaining levels.
        is_leaf_pair = (left_stop - left == 1) & (right_stop - right == 1)
        is_match = (
            is_leaf_pair
            & (left != right)
            & (np.bitwise_count(keys[left] ^ keys[right]) <= max_distance)
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _child_pairs(
                keys,
                pairs[:, ~is_leaf_pair],
                depth,
                _error_budget(depth + 1, max_distance),
            )
            for offset in range(0, children.shape[1], _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        depth + 1,
                        children[:, offset : offset + _PAIR_BATCH_SIZE].astype(
                            np.int32
                        ),
                    )
                )


def _child_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_errors: int
) -> np.ndarray:
    left, left_stop, right, right_stop, errors = pairs
    cumulative_ones = sizes_to_offsets(
        (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
    )
    left_split = left_stop - (cumulative_ones[left_stop] - cumulative_ones[left])
    right_split = right_stop - (cumulative_ones[right_stop] - cumulative_ones[right])
    children = np.hstack(
        [
            [left, left_split, right, right_split, errors],
            [left_split, left_stop, right_split, right_stop, errors],
            [left, left_split, right_split, right_stop, errors + 1],
            # Skip self-pairs, for which this case is symmetric to the one above.
            np.stack([left_split, left_stop, right, right_split, errors + 1])[
                :, left != right
            ],
        ]
    )
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= max_errors),
    ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place. ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
