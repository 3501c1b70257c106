"""Line ranges of a page, and prefix sums for constant-time range totals at any nesting depth."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import numpy as np

from weighbridge.llm.html_lines import Element, Line

SHORT_LINE, SHORT_BLOCK = 80, 200
_SENTENCE_ENDS = ".!?。"

LineRange = tuple[int, int]  # Half-open range of line indices: [start, stop).
PrefixSums = list[
    int
]  # Entry i is the sum over the lines before line i; the last entry is the page total.


def prefix_sums(values: Iterable[int]) -> PrefixSums:
    return list(accumulate(values, initial=0))


def sum_over_block(sums: PrefixSums, block: Element) -> int:
    return sums[block.stop] - sums[block.first]


def get_line_ranges(blocks: Iterable[Element]) -> list[LineRange]:
    return [(block.first, block.stop) for block in blocks]


def coverage(ranges: list[LineRange], n_lines: int) -> np.ndarray:
    """Count the ranges that contain each line."""
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=n_lines + 1)
        for endpoints in zip((0, 0), *ranges)
    )
    return np.cumsum(start_counts - stop_counts)[:-1]


def is_sentence(line: Line) -> bool:
    return line.text[-1] in _SENTENCE_ENDS
