"""Approximate string matching: find every passage window that occurs in a text within an edit budget.

An edit affects at most one of a window's disjoint q-grams, so a match with ``k`` edits preserves ``p - k``
of ``p`` such q-grams, on at most ``k + 1`` adjacent diagonals (the q-gram lemma). Three stages
narrow the search, with no false negatives:

1. An inverted index of those q-grams finds the ones shared with the text. Hits are counted per window
   in overlapping diagonal bands, and regions below the threshold are dropped.
2. In the remaining regions the lemma is applied to half q-grams, of which a match preserves
   ``2 p - k``. A common phrase can pass the first threshold, but falls far short of this one.
3. The remaining candidates are verified by banded alignment.

A frequent q-gram would scan a long posting list at every occurrence. To avoid this, a window's q-grams are
paired, and each is indexed with each half of its partner. If a pair has one edit, one q-gram and half
of the other are intact, and that half is at most one diagonal off (Burkhardt and Kärkkäinen 2002).
A pair with more edits may be missed, but the threshold already allows for losing both its q-grams.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from weighbridge.llm.batches import ngram_hashes, sizes_to_offsets, concat_ranges

_POSITIONS_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 19
_REGIONS_AT_ONCE = 4000
_ALIGNMENTS_AT_ONCE = 1 << 10
_NO_CONTEXT_KIND = 4
_HALF_HASH_MULTIPLIER = np.uint32(0xCC9E2D51)
# Odd multipliers that separate the keys of the four context kinds and of unpaired q-grams.
_CONTEXT_HASH_MULTIPLIERS = np.array(
    [0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1, 0x9E3779B1], np.uint32
)


@dataclass(frozen=True)
class WindowSearch:
    """Sliding-window and edit budget settings. Lengths are in characters.

    A window starts every ``stride`` characters, and the last is aligned to the passage end; a passage shorter
    than ``window`` is a single window. The budget is ``error_rate`` times the length, capped so that
    at least one q-gram stays intact.
    """

    window: int = 80
    stride: int = 8
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not (
            2 <= self.q <= self.window and self.stride >= 1 and self.error_rate >= 0
        ):
            raise ValueError(
                "need 2 <= q <= window, a positive stride and no negative error_rate"
            )

    def edits(self, length):
        return np.minimum(
            np.floor(self.error_rate * length + 1e-9).astype(int), length // self.q - 1
        )

    @property
    def band_step(self) -> int:
        """Stride between bands. Bands are twice this wide, so any alignment within the budget fits inside one."""
        return max(int(self.edits(self.window)), 1)

    @property
    def region(self) -> int:
        """Length of the text that a window can align to within one band."""
        return self.window + 2 * self.band_step

    @property
    def contexts(self) -> list[tuple[int, ...]]:
        """Possible offsets from a q-gram to its partner's halves: near and far after it, then near and far before."""
        near = self.q
        far = 2 * self.q - self.q // 2
        half = self.q // 2
        return [
            (near,),
            (far, far - 1, far + 1),
            (-half,),
            (-near, -near - 1, -near + 1),
        ]


class WindowIndex(NamedTuple):
    """Index over passages concatenated as code points. Duplicate windows are indexed only at their first occurrence."""

    codes: np.ndarray
    marks: np.ndarray  # One-byte fingerprint of the half q-gram at each position.
    known_qgrams: (
        np.ndarray
    )  # This and known_keys are hash filters that avoid most index lookups.
    known_keys: np.ndarray
    keys: np.ndarray  # Sorted hashes of a q-gram and its context.
    positions: np.ndarray
    needed: (
        np.ndarray
    )  # At each position, the minimum number of shared q-grams for a window of that passage.
    window_start: np.ndarray
    window_end: np.ndarray
    owner_start: (
        np.ndarray
    )  # Offsets into owners, which lists each window's passages, once per occurrence.
    owners: np.ndarray
    n_windows: np.ndarray  # Window count per passage.


def index_windows(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, search: WindowSearch
) -> WindowIndex:
    """Index the passages at offsets ``starts`` in ``codes``. Each must be at least ``q`` characters long."""
    q = search.q
    width = np.minimum(lengths, search.window)
    n_windows = -((width - lengths) // search.stride) + 1
    passage_ids = np.repeat(np.arange(len(starts)), n_windows)
    start = starts[passage_ids] + np.minimum(
        concat_ranges(0 * starts, n_windows) * search.stride,
        (lengths - width)[passage_ids],
    )
    first_occurrence = _first_occurrence_indices(codes, start, width[passage_ids])
    distinct, n_occurrences = np.unique(first_occurrence, return_counts=True)
    start = start[distinct]
    size = width[passage_ids[distinct]]

    # Skip an unpaired q-gram and lower the threshold, unless that would reduce the threshold to zero.
    needs_unpaired = width // q - width // q % 2 <= search.edits(width)
    min_hits = np.zeros(len(codes), np.int16)
    min_hits[concat_ranges(starts, lengths)] = np.repeat(
        width // (2 * q) * 2 + needs_unpaired - search.edits(width), lengths
    )
    is_pair_start = np.zeros(len(codes), bool)
    for offset in range(0, search.window, 2 * q):
        is_pair_start[start[offset + 2 * q <= size] + offset] = True
    pairs = np.flatnonzero(is_pair_start)
    unpaired = (start + size - q)[needs_unpaired[passage_ids[distinct]]]

    half_hashes = _half_hashes(codes, search)
    qgrams, positions = _qgram_hashes(half_hashes, search), [
        pairs,
        pairs,
        pairs + q,
        pairs + q,
    ]
    keys = [
        _build_index_keys(
            qgrams[pos], half_hashes[pos + search.contexts[kind][0]], kind
        )
        for kind, pos in enumerate(positions)
    ]
    keys, positions = np.concatenate(
        [*keys, _build_index_keys(qgrams[unpaired], 0, _NO_CONTEXT_KIND)]
    ), np.concatenate([*positions, unpaired])
    order = np.argsort(keys)
    return WindowIndex(
        codes=codes,
        marks=_hash_fingerprints(half_hashes, search),
        known_qgrams=_build_hash_filter(qgrams[positions]),
        known_keys=_build_hash_filter(keys),
        keys=keys[order],
        positions=positions[order].astype(np.int32),
        needed=min_hits,
        window_start=start,
        window_end=start + size,
        owner_start=sizes_to_offsets(n_occurrences),
        owners=passage_ids[np.argsort(first_occurrence, kind="stable")].astype(
            np.int32
        ),
        n_windows=n_windows,
    )


def find_window_matches(
    codes: np.ndarray, index: WindowIndex, search: WindowSearch
) -> Iterator[np.ndarray]:
    """Yield all matches in batches, with array rows for window, start, end and edit distance. May yield duplicates."""
    half_hashes = _half_hashes(codes, search)
    marks = _hash_fingerprints(half_hashes, search)
    for in_text, in_passages in _find_shared_qgrams(half_hashes, index, search):
        regions = _dense_regions(in_text, in_passages, index, search)
        if candidates := [
            batch[:, _shares_halves(marks, *batch, index, search)]
            for batch in _iter_batches(regions, _REGIONS_AT_ONCE)
        ]:
            yield from (
                _verify_candidates(codes, *batch, index, search)
                for batch in _iter_batches(np.hstack(candidates), _ALIGNMENTS_AT_ONCE)
            )


def _iter_batches(regions: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (
        regions[:, offset : offset + size]
        for offset in range(0, regions.shape[1], size)
    )


def _first_occurrence_indices(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    text = codes.tobytes().decode("utf-32-le")
    first_seen = {}
    spans = enumerate(zip(starts.tolist(), sizes.tolist()))
    return np.fromiter(
        (first_seen.setdefault(text[pos : pos + size], i) for i, (pos, size) in spans),
        np.int64,
        len(starts),
    )


def _half_hashes(codes: np.ndarray, search: WindowSearch) -> np.ndarray:
    return deque(ngram_hashes(codes, search.q // 2), maxlen=1).pop()


def _qgram_hashes(half_hashes: np.ndarray, search: WindowSearch) -> np.ndarray:
    second_half_offset = search.q - search.q // 2
    return (
        half_hashes[:-second_half_offset] * _HALF_HASH_MULTIPLIER
        + half_hashes[second_half_offset:]
    )


def _hash_fingerprints(half_hashes: np.ndarray, search: WindowSearch) -> np.ndarray:
    """Return the top byte of each hash, padding both ends of the array for regions that extend out of bounds."""
    return np.pad((half_hashes >> 24).astype(np.uint8), search.region)


def _build_index_keys(
    qgrams: np.ndarray, half_hashes: np.ndarray | int, kind: int
) -> np.ndarray:
    """Hash q-grams with their context. Collisions inflate hit counts, which adds work but never drops a match."""
    return (qgrams ^ qgrams >> 15 ^ half_hashes) * _CONTEXT_HASH_MULTIPLIERS[kind]


def _build_hash_filter(hashes: np.ndarray) -> np.ndarray:
    hash_filter = np.zeros(1 << min((16 * len(hashes) + 1).bit_length(), 25), bool)
    hash_filter[hashes >> (33 - len(hash_filter).bit_length())] = True
    return hash_filter


def _probe_hash_filter(hash_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        hash_filter.take(hashes >> (33 - len(hash_filter).bit_length()))
    )


def _find_shared_qgrams(
    half_hashes: np.ndarray, index: WindowIndex, search: WindowSearch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text and passage positions of shared q-grams, in blocks that overlap by the maximum match length."""
    overlap = search.window + search.band_step
    for base in range(
        0, len(half_hashes) if len(index.keys) else 0, _POSITIONS_AT_ONCE
    ):
        positions, starts, sizes = _lookup_postings(
            half_hashes[base : base + _POSITIONS_AT_ONCE + overlap], index, search
        )
        split_points = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _HITS_AT_ONCE, prepend=-1)
        )
        for start, stop in pairwise(
            [*np.unique(positions[split_points] // overlap * overlap), len(half_hashes)]
        ):
            block = slice(*np.searchsorted(positions, [start, stop + overlap]))
            yield base + np.repeat(positions[block], sizes[block]), index.positions[
                concat_ranges(starts[block], sizes[block])
            ]


def _lookup_postings(
    half_hashes: np.ndarray, index: WindowIndex, search: WindowSearch
) -> tuple[np.ndarray, ...]:
    """Return the text position (ascending) and posting list start and size for each key found in the index."""
    qgrams = _qgram_hashes(half_hashes, search)
    anchors = _probe_hash_filter(index.known_qgrams, qgrams)
    qgrams = qgrams[anchors]
    contexts = (
        (kind, offset)
        for kind, offsets in enumerate(search.contexts)
        for offset in offsets
    )
    keys = [
        _build_index_keys(qgrams, half_hashes.take(anchors + offset, mode="clip"), kind)
        for kind, offset in contexts
    ]
    keys = np.stack([*keys, _build_index_keys(qgrams, 0, _NO_CONTEXT_KIND)], axis=1)
    candidates = _probe_hash_filter(index.known_keys, keys.ravel())
    # Binary search is much faster when the lookup keys are sorted.
    lookup_keys, inverse = np.unique(keys.ravel()[candidates], return_inverse=True)
    starts, stops = (
        np.searchsorted(index.keys, lookup_keys, side)[inverse]
        for side in ("left", "right")
    )
    found = stops > starts
    return (
        anchors[candidates[found] // keys.shape[1]],
        starts[found],
        (stops - starts)[found],
    )


def _dense_regions(
    in_text: np.ndarray,
    in_passages: np.ndarray,
    index: WindowIndex,
    search: WindowSearch,
) -> np.ndarray:
    """Return each window that meets the q-gram threshold within a band, along with that band's first diagonal."""
    band = (in_text - in_passages) // search.band_step
    hits = (band << 32) + in_passages
    hits = np.sort(np.concatenate([hits, hits - (1 << 32)]))
    hits = hits[np.diff(hits, append=-1 << 62) != 0]
    position = hits & 0xFFFFFFFF

    # Hits are now sorted by band and position, so a window meets the threshold if it spans the
    # required number of consecutive hits, counting from its first.
    last = np.arange(len(hits)) + index.needed.take(position) - 1
    span_length = hits.take(last, mode="clip") - hits + search.q
    first = np.flatnonzero((span_length <= search.window) & (last < len(hits)))
    gap_before = np.where(first > 0, hits[first] - hits[first - 1], search.window)
    first_window = np.maximum(
        np.searchsorted(index.window_start, position[first] - gap_before, "right"),
        np.searchsorted(index.window_end, position[first] + span_length[first]),
    )
    n_windows = np.maximum(
        np.searchsorted(index.window_start, position[first], "right") - first_window, 0
    )
    return np.stack(
        [
            concat_ranges(first_window, n_windows),
            np.repeat((hits[first] >> 32) * search.band_step, n_windows),
        ]
    )


def _shares_halves(
    marks: np.ndarray,
    window: np.ndarray,
    diagonal: np.ndarray,
    index: WindowIndex,
    search: WindowSearch,
) -> np.ndarray:
    """Check per region that the number of disjoint half q-grams missing from the band is within the edit budget."""
    half = search.q // 2
    start = index.window_start[window]
    length = index.window_end[window] - start
    covered_length = search.window // half * half
    text = sliding_window_view(marks, search.region)[
        search.region + start + diagonal
    ].T.copy()
    pattern = (
        sliding_window_view(index.marks, covered_length)[search.region + start]
        .T[::half]
        .copy()
    )
    unmatched = np.arange(len(pattern))[:, None] < length // half
    for offset in range(2 * search.band_step):
        unmatched &= text[offset : offset + covered_length : half] != pattern
    return unmatched.sum(axis=0, dtype=np.int32) <= search.edits(length)


def _verify_candidates(
    codes: np.ndarray,
    window: np.ndarray,
    diagonal: np.ndarray,
    index: WindowIndex,
    search: WindowSearch,
):
    """Return the window, start, end and edit distance of each region whose best alignment is within the budget."""
    band_width = 2 * search.band_step
    start = index.window_start[window]
    length = index.window_end[window] - start
    text_start = start + diagonal
    rows = np.arange(length.max())[:, None]
    max_edits = search.edits(length)
    text = codes.take(
        text_start + np.arange(len(rows) + band_width - 1)[:, None], mode="clip"
    )
    pattern = np.where(
        rows < length,
        index.codes.take(start + rows, mode="clip"),
        np.iinfo(np.uint32).max,
    )
    # Shape: (window characters, band diagonals, regions).
    char_matches = (
        sliding_window_view(text, band_width, axis=0).transpose(0, 2, 1)
        == pattern[:, None]
    )
    edits, start_diag, end_diag = _align(char_matches, length)
    return np.stack(
        [window, text_start + start_diag, text_start + length + end_diag, edits]
    )[:, edits <= max_edits]


def _align(char_matches: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each region's minimum edit distance and the start and end diagonals of that alignment.

    The dynamic programming table is filled row by row, vectorized across regions. Each cell encodes
    its distance times the band width, plus the start diagonal of its alignment.
    """
    band_width = char_matches.shape[1]
    diagonals = np.arange(band_width, dtype=np.int32)[:, None]
    edit_cost = np.int32(band_width)
    row = np.repeat(diagonals, len(length), axis=1)
    final_row = np.empty_like(row)
    distinct_lengths = set(length.tolist())
    for prefix_length, cost in enumerate(
        ~char_matches[: max(distinct_lengths, default=0)] * edit_cost, start=1
    ):
        prev_row, row = row, row + cost
        np.minimum(row[:-1], prev_row[1:] + edit_cost, out=row[:-1])
        for n_inserted in 1 << np.arange((band_width - 1).bit_length(), dtype=np.int32):
            np.minimum(
                row[n_inserted:],
                row[:-n_inserted] + n_inserted * edit_cost,
                out=row[n_inserted:],
            )
        if prefix_length in distinct_lengths:
            np.copyto(final_row, row, where=length == prefix_length)
    return *np.divmod(final_row.min(axis=0), band_width), final_row.argmin(axis=0)
