"""Main text extraction from web pages using tag ratios (based on Weninger, Hsu and Han 2010).

1. Compute each line's text-to-tag ratio, excluding link text.
2. Smooth the ratios with a Gaussian kernel. Distance is measured by the container boundaries
   between two lines, so a short paragraph inherits the density of adjacent paragraphs, a
   caption inherits less, and a sidebar next to the article almost none.
3. Find the threshold between sparse and dense lines with two-means clustering.
4. Keep every region of dense lines as content, along with the headings above it.

Markup can scale a line's ratio (see :mod:`line_weights`). Heavily penalized lines are smoothed
separately, so an ad neither gains density from the surrounding paragraphs nor splits them apart.

Each page is processed independently within its partition, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from weighbridge.llm.batches import map_texts
from weighbridge.llm.html_lines import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)
from weighbridge.llm.line_weights import STRONG_DOUBT, WeightedLines, weigh_lines

# Density cap in characters per tag. Higher ratios make text no more likely to be content.
FULL_DENSITY = 200
# Distance added per container boundary, in the same units as sigma: by default, and inside the article element.
EDGE, EDGE_IN_ARTICLE = 4, 1
HEADING_SHARE = 0.1
_MAX_HEADLINE_DISTANCE = 8
_NON_CONTAINER_TAGS = PROSE_TAGS | {"header", "hgroup"}


def extract_main_text(html: Column | str, sigma: float = 4.0) -> Column:
    """Extract a page's article as newline-separated blocks; empty if the page is null, empty or has no article.

    Character references are decoded, and whitespace within a block is collapsed to one space. Pages of
    any length or depth are parsed in full, in linear time. Lines exactly at the threshold are kept.
    The result depends only on the HTML, so duplicate rows get the same output and other columns have no effect.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page.decode("utf-8", "replace"), sigma)
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return map_texts(html, extract_batch, pa.string())


def extract_page_text(html: str, sigma: float = 4.0) -> str:
    lines, blocks = parse_lines(html)
    if not lines:
        return ""
    page = weigh_lines(lines, blocks)
    density = line_densities(lines, blocks, page, sigma)
    is_dense = (density >= two_means_threshold(density)) & (density > 0)
    return "\n".join(
        line.text
        for line, is_content in zip(
            lines, _with_headings(is_dense.tolist(), lines, page)
        )
        if is_content
    )


def line_densities(
    lines: list[Line], blocks: list[Element], page: WeightedLines, sigma: float
) -> np.ndarray:
    """Compute the smoothed, weighted text-to-tag ratio of each line."""
    ratios = np.array(
        [max(len(line.text) - line.link_chars, 0) / line.n_tags for line in lines]
    )
    ratios[[line.block.tag in HEADING_TAGS for line in lines]] *= HEADING_SHARE
    lines_by_penalty = defaultdict(list)
    tree = _ContainerTree(blocks, page.article, int(3 * sigma) + 1)
    for i, weight in enumerate(page.weights.tolist()):
        if weight:
            lines_by_penalty[round(math.log(weight, STRONG_DOUBT))].append(i)

    density = np.zeros(len(lines))
    for penalty_level, line_indices in lines_by_penalty.items():
        containers = [tree.holder[lines[i].block] for i in line_indices]
        totals = Counter()
        for container, ratio in zip(containers, ratios[line_indices].tolist()):
            totals[container] += ratio
        # A container contributes the total of all its lines at every position where its text appears.
        positions = np.cumsum([0, *map(tree.distance, containers, containers[1:])])
        position_totals = np.zeros(positions[-1] + 1)
        for position, container in dict.fromkeys(zip(positions.tolist(), containers)):
            position_totals[position] += totals[container]
        smoothed = np.minimum(
            gaussian_smooth(np.minimum(position_totals, FULL_DENSITY), sigma)[
                positions
            ],
            FULL_DENSITY,
        )
        # Heavily penalized text can still be the densest on a page, but only if its unweighted density reaches the cap.
        density[line_indices] = (
            page.weights[line_indices]
            * smoothed
            * (smoothed == FULL_DENSITY if penalty_level else 1)
        )
    return density


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with an unnormalized Gaussian kernel (peak 1) truncated at three ``sigma``."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel)[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the optimal split. A zero is appended because a page may be all content."""
    sorted_values = np.sort(np.append(values, 0))
    n_low = np.arange(1, len(sorted_values))
    low_sum = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[1 + np.argmax(low_sum**2 / (n_low * n_low[::-1]))]


class _ContainerTree:
    """The tree of a page's containers: the blocks that group paragraphs, as opposed to those that mark up prose."""

    def __init__(
        self, blocks: list[Element], article: Element | None, distance_cutoff: int
    ):
        self._far = distance_cutoff
        self.holder = {None: None}
        self._depth = {None: 0}
        self._edge = {None: EDGE}
        self._one_line_majority = Counter()
        for block in blocks:
            parent_container = self.holder[block.parent]
            spans_parent = parent_container and (
                parent_container.first,
                parent_container.stop,
            ) == (block.first, block.stop)
            is_container = block.tag not in _NON_CONTAINER_TAGS and not spans_parent
            self.holder[block] = block if is_container else parent_container
            self._depth[block] = self._depth[block.parent] + is_container
            self._edge[block] = (
                EDGE_IN_ARTICLE
                if article and block.parent is article
                else self._edge[block.parent]
            )
            if is_container and block.stop > block.first:
                self._one_line_majority[self._kind(block)] += (
                    1 if block.stop - block.first == 1 else -1
                )

    def distance(self, node: Element, other: Element) -> int:
        """Return the weighted path length between two containers, stopping at the cutoff. Section-only paths return 0."""
        distance, crossed_tags = 0, set()
        # Treat matching single-line siblings, such as table cells, as paragraphs of one container.
        are_similar = (
            node.stop - node.first == other.stop - other.first == 1
            and self._kind(node) == self._kind(other)
        )
        if are_similar and self._one_line_majority[self._kind(node)] > 0:
            return 0
        while node is not other and (
            distance < self._far or crossed_tags == {"section"}
        ):
            if self._depth[node] < self._depth[other]:
                node, other = other, node
            crossed_tags.add(node.tag)
            node, distance = self.holder[node.parent], distance + self._edge[node]
        return 0 if crossed_tags == {"section"} else distance

    def _kind(self, container: Element) -> tuple:
        return (
            self.holder[container.parent],
            container.tag,
            container.attributes.get("class"),
        )


def _with_headings(
    is_content: list[bool], lines: list[Line], page: WeightedLines
) -> list[bool]:
    """Add headings to the ``is_content`` mask in place and return it.

    A heading directly above a content line is kept unless it has a lower weight than that line.
    The headline is kept if content follows shortly after it.
    """
    for i in reversed(range(len(lines) - 1)):
        if (
            is_content[i + 1]
            and lines[i].block.tag in HEADING_TAGS
            and page.weights[i] >= page.weights[i + 1]
        ):
            is_content[i] = True
    if page.headline is not None:
        following = (
            page.headline
            + np.flatnonzero(page.weights[page.headline :])[:_MAX_HEADLINE_DISTANCE]
        )
        is_content[page.headline] = any(is_content[i] for i in following)
    return is_content
