"""Exact nearest-centroid search over integer points grouped into fixed-size blocks along a Hilbert curve.

Consecutive points on the curve are spatially close, so each block has a small bounding box. The box is
used to prune centroids for the whole block, and distances are computed only for the remaining candidates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_KEY_BITS = 63
# Number of distances computed per batch, sized to fit in the CPU cache.
_KERNEL_CELLS = 1 << 17


class Blocks(NamedTuple):
    points: (
        np.ndarray
    )  # Shape (n_blocks, block_size, n_dims). A partial block is padded with its last point.
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    @property
    def is_point(self) -> np.ndarray:
        return np.arange(self.points.shape[1]) < self.size[:, None]


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling 2004)."""
    axes = np.array(cells.T, np.uint16, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.uint16)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort the points along a Hilbert curve through their bounding box.

    If there are more dimensions than key bits, only those with the widest range are used.
    """
    extent = np.ptp(points, axis=0)
    coords = points[:, np.argsort(-extent, kind="stable")[:_KEY_BITS]]
    # Several thousand grid cells per point give sufficient resolution.
    bits = min(
        -(-(len(points).bit_length() + 12) // coords.shape[1]),
        _KEY_BITS // coords.shape[1],
        16,
    )
    cells = (coords - coords.min(axis=0)) // ((extent.max() >> bits) + 1)
    return np.argsort(hilbert_keys(cells, bits))


def split_into_blocks(points: np.ndarray, block_size: int) -> Blocks:
    starts = np.arange(0, len(points), block_size)
    padded = points.take(starts[:, None] + np.arange(block_size), axis=0, mode="clip")
    size = np.minimum(len(points) - starts, block_size)
    return Blocks(
        padded,
        size,
        padded.min(axis=1),
        padded.max(axis=1),
        np.add.reduceat(points, starts),
    )


def find_candidate_centroids(blocks: Blocks, centroids: np.ndarray) -> np.ndarray:
    """Return a per-block mask of the centroids that may be nearest to some point in the block's bounding box."""
    low = blocks.low[:, None]
    high = blocks.high[:, None]
    min_dist = _squared_norm(np.clip(centroids, low, high) - centroids)
    max_dist = _squared_norm(np.maximum(centroids - low, high - centroids))
    # Also prune a centroid if, even at its most favourable corner, it loses to the one with the lowest upper bound.
    best_idx = max_dist.argmin(axis=1)[:, None]
    corner = np.where(centroids > centroids[best_idx], high, low)
    margin = _squared_norm(corner - centroids) - _squared_norm(
        corner - centroids[best_idx]
    )
    return (min_dist <= max_dist.min(axis=1, keepdims=True)) & (
        margin < (np.arange(len(centroids)) <= best_idx)
    )


def find_nearest_centroids(
    points: np.ndarray, candidate_mask: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it.

    Only the centroids in ``candidate_mask`` for the point's block are searched. Ties go to the lowest index.
    """
    nearest = np.zeros(points.shape[:2], np.int32)
    distance = np.zeros(points.shape[:2], np.int64)
    candidate_counts = candidate_mask.sum(axis=1)
    batch_size = max(_KERNEL_CELLS // points.shape[1], 1)
    for n_candidates in np.flatnonzero(np.bincount(candidate_counts)).tolist():
        block_ids = np.flatnonzero(candidate_counts == n_candidates)
        for rows in np.array_split(
            block_ids,
            min(len(block_ids) * n_candidates // batch_size + 1, len(block_ids)),
        ):
            candidate_ids = np.nonzero(candidate_mask[rows])[1].reshape(
                len(rows), n_candidates
            )
            best_idx, distance[rows] = _find_nearest_candidates(
                points[rows], centroids[candidate_ids]
            )
            nearest[rows] = np.take_along_axis(candidate_ids, best_idx, axis=1)
    return nearest, distance


def sum_by_centroid(blocks: Blocks, centroids: np.ndarray) -> np.ndarray:
    """Return one row per centroid: the elementwise sum of its assigned points, followed by their count."""
    # The extra last row collects the padding points.
    totals = np.zeros((len(centroids) + 1, centroids.shape[1] + 1), np.int64)
    candidate_mask = find_candidate_centroids(blocks, centroids)
    resolved = candidate_mask.sum(axis=1) == 1
    np.add.at(
        totals,
        candidate_mask[resolved].argmax(axis=1),
        np.column_stack([blocks.total, blocks.size])[resolved],
    )

    points = blocks.points[~resolved]
    nearest = np.where(
        blocks.is_point[~resolved],
        find_nearest_centroids(points, candidate_mask[~resolved], centroids)[0],
        -1,
    )
    for total, values in zip(totals.T, [*points.reshape(-1, centroids.shape[1]).T, 1]):
        np.add.at(total, nearest.ravel(), values)
    return totals[:-1]


def _find_nearest_candidates(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest candidate within its block and the squared distance to it.

    All blocks must have the same number of candidates. The computation is vectorised across blocks
    and uses int32 when no distance can overflow it.
    """
    span = int(max(points.max(), candidates.max())) - int(
        min(points.min(), candidates.min())
    )
    dtype = np.int32 if points.shape[2] * span**2 < 2**31 else np.int64
    points, candidates = (
        values.T.astype(dtype, order="C") for values in (points, candidates)
    )
    distances = np.zeros((candidates.shape[1], *points.shape[1:]), dtype)
    diff = np.empty_like(distances)
    for point_coords, candidate_coords in zip(points, candidates):
        np.subtract(point_coords, candidate_coords[:, None], out=diff)
        distances += np.square(diff, out=diff)
    min_dist = distances.min(axis=0)
    reverse_idx = np.arange(len(distances), 0, -1, dtype=dtype)[:, None, None]
    return (
        len(distances) - ((distances == min_dist) * reverse_idx).max(axis=0).T,
        min_dist.T,
    )


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
