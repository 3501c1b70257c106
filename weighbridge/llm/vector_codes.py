"""Vector compression by product quantisation (Jégou, Douze and Schmid 2011), using exact integer arithmetic.

Vectors are split into equal-length subvectors, and k-means over all vectors trains one codebook per
subspace. Each task sorts its subvectors along a Hilbert curve once and stores them as flat blocks, each
with its bounding box and sum. In every iteration, bounding-box distances select each block's candidate
centroids. A block with one candidate reuses its stored sum; otherwise each point is compared with the
candidates.

Vectors are never shuffled, so duplicates cause no skew. Only per-centroid sums are shuffled, and
integer sums make the result independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weighbridge.functions.names import quoted
from weighbridge.llm.batches import to_binary_array, rebatch_by_size, from_binary_array
from weighbridge.llm.hilbert_blocks import (
    Blocks,
    split_into_blocks,
    sum_by_centroid,
    hilbert_order,
    find_nearest_centroids,
    find_candidate_centroids,
)
from weighbridge.validation import require_columns, require_unreserved
from weighbridge.workspace import store

_COMPONENTS_AT_ONCE = 1 << 22
_BLOCK_SIZE = 32
_BLOCK_DTYPES = {"points": "<i4", "low": "<i4", "high": "<i4", "total": "<i8"}
_BLOCK_SCHEMA = "part long, size long, " + ", ".join(
    f"{name} binary" for name in _BLOCK_DTYPES
)


class Codebooks(NamedTuple):
    entries: np.ndarray  # Centroids, with shape (subspaces, centroids, components).
    scale: int  # Fixed-point scale: a component x is represented as floor(scale * x).

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit codebooks to every valid ``embedding``, initialising from the vectors with the smallest ``vec_id``.

    Each k-means iteration assigns every subvector to its nearest centroid (ties go to the first), then
    updates the centroid of each non-empty cluster to its mean, rounded down. With fewer than ``n_entries``
    vectors there is one centroid per vector, and with no vectors the codebooks are empty.

    A vector is valid if it is not null or empty, contains only finite values, and has the most common
    length (ties go to the longest). Duplicate rows are all counted. Null ids sort last, and equal ids
    are ordered by embedding. Raises ``ValueError`` if the length is not divisible by ``n_parts`` or
    if squared distances could overflow 64 bits.
    """
    require_columns(vectors, ["vec_id", "embedding"])
    if min(n_parts, n_entries, scale) < 1:
        raise ValueError("n_parts, n_entries and scale must be positive")
    finite_vectors = vectors.select("vec_id", "embedding").filter(_is_finite())
    max_abs = F.expr(
        "max(greatest(array_max(embedding), -array_min(embedding))) AS largest"
    )
    length_stats = finite_vectors.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("n"), max_abs
    )
    most_common = length_stats.orderBy(F.desc("n"), F.desc("length")).first()
    if most_common is None:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)
    if most_common.length % n_parts:
        raise ValueError(
            f"vectors of length {most_common.length} cannot be cut into {n_parts} equal parts"
        )
    if (
        2 * scale * most_common.largest + 1
        >= (2**63 * n_parts / most_common.length) ** 0.5
    ):
        raise ValueError(
            f"components of size {most_common.largest:g} are too large for a scale of {scale}"
        )

    valid_vectors = finite_vectors.filter(F.size("embedding") == most_common.length)
    seed_rows = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .collect()
    )
    centroids = _to_integer_subvectors(
        np.array([row.embedding for row in seed_rows]), len(seed_rows), n_parts, scale
    )
    blocks = store(
        valid_vectors.select("embedding").mapInArrow(
            partial(_build_sorted_blocks, n_parts, scale), _BLOCK_SCHEMA
        )
    )
    for _ in range(n_rounds):
        centroids = _update_centroids(blocks, centroids)
    return Codebooks(centroids, scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Encode each ``embedding`` that is finite and matches the codebook dimension.

    Returns the ``keep`` columns plus ``codes``, the index of each subvector's nearest centroid (ties go
    to the first), and ``error``, the sum of squared distances to those centroids. Duplicate rows are
    preserved, and other columns are dropped.
    """
    require_columns(vectors, [*keep, "embedding"])
    require_unreserved(keep, ["codes", "error"])
    valid_vectors = vectors.filter(
        _is_finite() & (F.size("embedding") == codebooks.dimension)
    )
    rows = valid_vectors.select(F.struct(*map(quoted, keep)).alias("row"), "embedding")
    schema = StructType(
        [
            rows.schema["row"],
            *StructType.fromDDL("codes array<int>, errors array<long>"),
        ]
    )
    encoded = rows.mapInArrow(partial(_encode, codebooks), schema)
    return encoded.selectExpr(
        "row.*",
        "codes",
        "aggregate(errors, 0L, (total, error) -> total + error) AS error",
    )


def decode_vectors(codes: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct an approximate vector from its codes. Returns null for null input."""
    flat_centroids = F.lit(((codebooks.entries + 0.5) / codebooks.scale).ravel())
    _, n_entries, sub_dim = codebooks.entries.shape
    subvectors = F.transform(
        codes,
        lambda code, subspace: F.slice(
            flat_centroids, (subspace * n_entries + code) * sub_dim + 1, sub_dim
        ),
    )
    return F.flatten(subvectors)


def _is_finite() -> Column:
    # Also rejects NaN and null elements: Spark orders NaN above infinity, and array_contains
    # returns null when there is no match and the array contains a null.
    return F.expr(
        "array_max(embedding) < float('inf') AND NOT array_contains(embedding, float('-inf'))"
    )


def _to_integer_subvectors(
    components: np.ndarray, n_vectors: int, n_parts: int, scale: int
) -> np.ndarray:
    """Convert components to fixed-point subvectors with shape (subspaces, vectors, components)."""
    scaled = np.multiply(components, scale, dtype=np.float64).reshape(
        n_vectors, n_parts, -1
    )
    return np.floor(scaled, out=scaled).swapaxes(0, 1).astype(np.int64, order="C")


def _iter_subspace_blocks(
    batch: pa.Table, n_parts: int, scale: int
) -> Iterator[tuple[np.ndarray, Blocks]]:
    """Yield the Hilbert sort order of the rows and the sorted blocks for each subspace."""
    components = batch["embedding"].combine_chunks().flatten().to_numpy()
    for points in _to_integer_subvectors(components, len(batch), n_parts, scale):
        order = hilbert_order(points)
        yield order, split_into_blocks(points[order], _BLOCK_SIZE)


def _build_sorted_blocks(
    n_parts: int, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize(values: np.ndarray, dtype: str) -> pa.Array:
        return to_binary_array(
            values.astype(dtype).ravel(), np.arange(len(values) + 1) * values[0].size
        )

    for batch in rebatch_by_size(batches, "embedding", _COMPONENTS_AT_ONCE):
        for subspace, (_, blocks) in enumerate(
            _iter_subspace_blocks(batch, n_parts, scale)
        ):
            serialized = {
                name: serialize(getattr(blocks, name), dtype)
                for name, dtype in _BLOCK_DTYPES.items()
            }
            yield pa.record_batch(
                {
                    "part": np.full(len(blocks.size), subspace),
                    "size": blocks.size,
                    **serialized,
                }
            )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    n_parts, n_entries, sub_dim = centroids.shape

    def deserialize(rows: pa.Table) -> Blocks:
        points, low, high, total = (
            from_binary_array(rows[name].combine_chunks(), dtype)[0].reshape(
                len(rows), -1
            )
            for name, dtype in _BLOCK_DTYPES.items()
        )
        return Blocks(
            points.reshape(len(rows), -1, sub_dim),
            rows["size"].to_numpy(),
            low,
            high,
            total,
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((n_parts, n_entries, sub_dim + 1), np.int64)
        for batch in rebatch_by_size(batches, "points", 4 * _COMPONENTS_AT_ONCE):
            subspaces = batch["part"].to_numpy()
            for subspace in np.unique(subspaces):
                partial_sums[subspace] += sum_by_centroid(
                    deserialize(batch.filter(subspaces == subspace)),
                    centroids[subspace],
                )
        yield pa.record_batch(
            {"cell": np.arange(partial_sums.size), "total": partial_sums.ravel()}
        )

    cells = sorted(
        blocks.mapInArrow(compute_partial_sums, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    totals = np.array([total for _, total in cells], np.int64).reshape(
        n_parts, n_entries, sub_dim + 1
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _encode(
    codebooks: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_parts = len(codebooks.entries)
    for batch in rebatch_by_size(batches, "embedding", _COMPONENTS_AT_ONCE):
        codes, errors = np.empty((len(batch), n_parts), np.int32), np.empty(
            (len(batch), n_parts), np.int64
        )
        for subspace, (order, blocks) in enumerate(
            _iter_subspace_blocks(batch, n_parts, codebooks.scale)
        ):
            centroids = codebooks.entries[subspace]
            nearest, distance = find_nearest_centroids(
                blocks.points, find_candidate_centroids(blocks, centroids), centroids
            )
            codes[order, subspace], errors[order, subspace] = (
                nearest[blocks.is_point],
                distance[blocks.is_point],
            )
        list_arrays = [
            pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * n_parts, values.ravel()
            )
            for values in (codes, errors)
        ]
        yield pa.record_batch(
            [batch["row"].combine_chunks(), *list_arrays], ["row", "codes", "errors"]
        )
