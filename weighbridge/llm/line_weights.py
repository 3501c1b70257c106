"""Per-line weights for the text-to-tag ratio, derived from the surrounding markup.

Text gets zero weight only where the HTML itself marks it as non-article content: navigation,
sidebars, footers, forms, logos and link lists. Weaker signals, such as a class name or a position before
the headline, apply a penalty that scales the ratio down and leaves the decision to the threshold.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from weighbridge.llm.headlines import find_headline, is_logo
from weighbridge.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line
from weighbridge.llm.html_names import get_boilerplate_labels
from weighbridge.llm.line_runs import (
    SHORT_BLOCK,
    SHORT_LINE,
    PrefixSums,
    LineRange,
    coverage,
    is_sentence,
    prefix_sums,
    get_line_ranges,
    sum_over_block,
)
from weighbridge.llm.side_boxes import (
    find_boilerplate_ranges,
    find_comments_and_teasers,
)

SLIGHT_DOUBT, STRONG_DOUBT = 0.8, 0.1

# Elements that mark boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav menu aside footer form dialog".split())
_OVERLAY_STYLE = re.compile(r"position\s*:\s*fixed", re.IGNORECASE)
_LINK_LINE_SHARE = 0.7
_FREE_TAGS, _CHARS_PER_TAG = 2, 12
_LONGEST_LABEL, _DIVIDER_CHARS = 20, 3


class WeightedLines(NamedTuple):
    weights: np.ndarray
    headline: int | None
    article: Element | None  # The first element marked up as the page's main article.


def weigh_lines(lines: list[Line], blocks: list[Element]) -> WeightedLines:
    """Weight each line and locate the headline and article. ``blocks`` must be in document order, parents first."""
    char_sums = prefix_sums(len(line.text) for line in lines)
    logo_mask = list(map(is_logo, lines))
    h1_sums = prefix_sums(
        line.block.tag == "h1" and not logo for line, logo in zip(lines, logo_mask)
    )
    bare_sentence_sums = prefix_sums(
        4 * line.bare_chars > len(line.text) and is_sentence(line) for line in lines
    )
    code_sums = prefix_sums(line.block.tag == "pre" for line in lines)
    is_link = np.array(
        [line.link_chars > _LINK_LINE_SHARE * len(line.text) for line in lines]
    )
    comments_and_teasers = find_comments_and_teasers(lines, blocks, is_link)
    block_weights = {None: 1.0}
    for block in blocks:
        n_chars = sum_over_block(char_sums, block)
        n_h1s = sum_over_block(h1_sums, block)
        local_weight = (
            1.0
            if _is_layout_wrapper(block, n_chars, char_sums[-1], n_h1s, h1_sums[-1])
            else _weight_from_labels(block)
        )
        is_markup_heavy = (
            not n_h1s and n_chars < char_sums[-1] and _is_mostly_markup(block, n_chars)
        )
        is_plain_text = sum_over_block(code_sums, block) or (
            block.tag in PROSE_TAGS and sum_over_block(bare_sentence_sums, block)
        )
        if block in comments_and_teasers or (is_markup_heavy and not is_plain_text):
            local_weight *= STRONG_DOUBT
        block_weights[block] = block_weights[block.parent] * local_weight

    is_metadata = [_is_byline(line) or _is_link_row(line) for line in lines]
    weights = np.array([block_weights[line.block] for line in lines]) * np.where(
        is_metadata, STRONG_DOUBT, 1
    )
    in_link_list = _flag_link_lists(lines, is_link)
    weights[in_link_list | logo_mask] = 0
    headline = find_headline(lines, blocks[0], weights > STRONG_DOUBT, weights > 0)
    weighted_char_sums = prefix_sums(
        round(weight * len(line.text)) for weight, line in zip(weights.tolist(), lines)
    )
    articles = _find_main_articles(blocks, headline, weighted_char_sums)
    penalized_ranges = _find_non_content_ranges(blocks, articles)
    if headline is not None:
        link_sums = prefix_sums(in_link_list.tolist())
        penalized_ranges += [
            (0, headline),
            *find_boilerplate_ranges(
                lines,
                blocks,
                headline,
                comments_and_teasers,
                weighted_char_sums,
                link_sums,
            ),
        ]
    if (
        lines[-1].text.startswith("©")
        and len(lines[-1].text) < SHORT_BLOCK
        and not lines[-1].block.declared
    ):
        penalized_ranges.append((len(lines) - 1, len(lines)))
    return WeightedLines(
        weights * STRONG_DOUBT ** coverage(penalized_ranges, len(lines)),
        headline,
        next(iter(articles), None),
    )


def _is_layout_wrapper(
    block: Element, n_chars: int, page_chars: int, n_h1s: int, page_h1s: int
) -> bool:
    """Return whether the block must contain the article, regardless of its boilerplate labels."""
    if block.role == "form" and SHORT_BLOCK < n_chars == page_chars:
        return True
    is_only_article = block.role == "article" and n_h1s == page_h1s
    return (
        n_h1s > 0
        and block.role != "header"
        and (is_only_article or 2 * n_chars > page_chars)
    )


def _weight_from_labels(block: Element) -> float:
    attributes = block.attributes
    if block.role in _BOILERPLATE_TAGS:
        return 0.0
    if attributes and (
        attributes.get("aria-hidden") == "true"
        or _OVERLAY_STYLE.search(attributes.get("style") or "")
    ):
        return STRONG_DOUBT
    # Skip misleading labels: a heading's id repeats its text, and body classes describe the whole layout.
    use_labels = (
        attributes
        and block.tag not in HEADING_TAGS
        and block.role not in ("html", "body", "main")
    )
    head_labels, modifier_labels = (
        get_boilerplate_labels(attributes) if use_labels else (set(), set())
    )
    if block.role == "header":
        head_labels.add(attributes.get("role") or "header")
    # A header that opens a later section belongs to that section, so it is not the page header.
    if block.parent and (block.parent.declared or block.parent.first):
        head_labels.discard("header")
    return STRONG_DOUBT if head_labels else SLIGHT_DOUBT if modifier_labels else 1.0


def _is_mostly_markup(block: Element, n_chars: int) -> bool:
    """Return whether the block is short and tag-dense, as is typical of ads. Prose blocks must also contain a link."""
    if (
        n_chars >= SHORT_BLOCK
        or block.tag in HEADING_TAGS
        or block.role in ("main", "article", "figure")
    ):
        return False
    return block.n_tags > _FREE_TAGS + n_chars / _CHARS_PER_TAG and (
        block.tag not in PROSE_TAGS or block.n_links > 0
    )


def _is_byline(line: Line) -> bool:
    """Return whether the line is short, inside a header, and neither a heading nor a sentence."""
    container = (
        line.block.parent if line.block.stop - line.block.first == 1 else line.block
    )
    in_header = "header" in (line.block.tag, container and container.tag)
    return (
        in_header
        and line.block.tag not in HEADING_TAGS
        and len(line.text) < SHORT_LINE
        and not is_sentence(line)
    )


def _flag_link_lists(lines: list[Line], is_link: np.ndarray) -> np.ndarray:
    """Flag link-heavy lines (except isolated ones in prose) and non-h1 headings directly above two or more of them."""
    tags = [line.block.tag for line in lines]
    is_heading = np.array([tag in HEADING_TAGS for tag in tags])
    link_mask = np.concatenate([[False], is_link & ~is_heading, [False, False]])
    in_link_list = link_mask[1:-2] & (
        link_mask[:-3]
        | link_mask[2:-1]
        | np.array([tag not in PROSE_TAGS for tag in tags])
    )
    return in_link_list | (
        is_heading
        & np.array([tag != "h1" for tag in tags])
        & link_mask[2:-1]
        & link_mask[3:]
    )


def _is_link_row(line: Line) -> bool:
    """Return whether the line is just delimiter-separated links with an optional leading label, e.g. "Tags: a, b"."""
    if line.n_links < 2 or line.block.tag not in ("p", "div") or is_sentence(line):
        return False
    label_end = line.text.find(": ", 0, _LONGEST_LABEL)
    return len(line.text) - line.link_chars <= (
        label_end + 2 if label_end > 0 else 0
    ) + _DIVIDER_CHARS * (line.n_links - 1)


def _find_main_articles(
    blocks: list[Element], headline: int | None, weighted_char_sums: PrefixSums
) -> list[Element]:
    """Return the article elements that contain the main content.

    In order of preference: the innermost article containing the headline, sibling articles of the same
    class that start just after it, or the longest article if it has more than half of the weighted text.
    """
    articles = [block for block in blocks if block.role == "article"]
    if enclosing := [
        block for block in articles if headline in range(block.first, block.stop)
    ]:
        return enclosing[-1:]
    following = [
        block
        for block in articles
        if headline is not None
        and block.first > headline
        and sum_over_block(weighted_char_sums, block)
    ]
    if (
        following
        and weighted_char_sums[following[0].first] - weighted_char_sums[headline + 1]
        < SHORT_LINE
    ):
        sibling_keys = [
            (block.parent, block.attributes.get("class")) for block in following
        ]
        if (
            len(
                siblings := [
                    block
                    for block, key in zip(following, sibling_keys)
                    if key == sibling_keys[0]
                ]
            )
            > 1
        ):
            return siblings
    longest = max(
        articles,
        key=lambda block: sum_over_block(weighted_char_sums, block),
        default=None,
    )
    return (
        [longest]
        if longest
        and 2 * sum_over_block(weighted_char_sums, longest) > weighted_char_sums[-1]
        else []
    )


def _find_non_content_ranges(
    blocks: list[Element], articles: list[Element]
) -> list[LineRange]:
    """Return the ranges outside the main articles or main element, plus those of other articles (comments or teasers)."""
    main_blocks = [
        block for block in blocks if block.role == "main" and block.stop > block.first
    ]
    content_blocks = articles or main_blocks[:1] or blocks[:1]
    main_articles = set(articles)
    start = content_blocks[0].first
    stop = content_blocks[-1].stop
    other_articles = (
        block
        for block in blocks
        if block.tag == "article"
        and block not in main_articles
        and not (main_articles and block.first <= start and stop <= block.stop)
    )
    return [(0, start), (stop, blocks[0].stop), *get_line_ranges(other_articles)]
