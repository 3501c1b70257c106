"""Detect comments, teasers, forms and sidebars from DOM structure alone, when the markup does not label them.

Article content can have the same structure: a timeline has dates like comments, and a listicle has linked
headings like teasers. A container is therefore flagged only if it also follows the article or is small
relative to it.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from weighbridge.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Line
from weighbridge.llm.html_names import is_comments_heading
from weighbridge.llm.line_runs import (
    SHORT_BLOCK,
    SHORT_LINE,
    PrefixSums,
    LineRange,
    is_sentence,
    get_line_ranges,
    sum_over_block,
)

_LABEL_CHARS = 20
_PROMPT_LINES = 3
_TEASER_LINES = 3
_PAGE_CONTAINER_TAGS = frozenset("html body main article".split())


def find_comments_and_teasers(
    lines: list[Line], blocks: list[Element], is_marker: np.ndarray
) -> set[Element]:
    """Find comments and teasers: structurally similar siblings with a short marker line followed by text."""
    group_keys = {
        block: (block.parent, block.tag, lines[block.first].block.tag)
        for block in blocks
        if block.stop - block.first > 1
        and is_marker[block.first]
        and lines[block.first].block.tag not in HEADING_TAGS
        and len(lines[block.first].text) < SHORT_LINE
        and not is_marker[block.first + 1 : min(block.first + 3, block.stop)].all()
    }
    group_sizes = Counter(group_keys.values())
    return {block for block, key in group_keys.items() if group_sizes[key] > 1}


def find_boilerplate_ranges(
    lines: list[Line],
    blocks: list[Element],
    headline: int,
    records: set[Element],
    text: PrefixSums,
    links: PrefixSums,
) -> list[LineRange]:
    """Return line ranges of boilerplate within or after the article. ``links`` counts the lines in link lists."""
    # The article spans at least the innermost element containing the headline and some body text.
    article = lines[headline].block.parent
    intro_end, n_lines = article.stop, len(lines)
    while article.parent and text[article.stop] - text[headline + 1] < SHORT_BLOCK:
        article = article.parent
    non_empty = [block for block in blocks if block.stop > block.first]
    after_article = [
        block
        for block in non_empty
        if block.first >= article.stop and not block.in_article
    ]
    after_lead = [
        block
        for block in non_empty
        if text[block.first] - text[headline + 1] >= SHORT_BLOCK
    ]

    # Dated or labelled entries are comments only after the article; inside it or a table they are content, e.g. a timeline.
    is_byline = np.array(
        [line.attributed or (line.n_tags > 2 and not line.bare_chars) for line in lines]
    )
    boilerplate = find_comments_and_teasers(
        lines, [block for block in after_article if block.tag != "tr"], is_byline
    )
    boilerplate.update(
        _find_entry_lists(lines, after_article),
        _find_control_containers(lines, blocks, headline, article, text),
    )
    for block in after_article:
        is_sidebar = 2 * sum_over_block(links, block) > block.stop - block.first
        is_legal_notice = block.tag == "address" or (
            block.stop == n_lines and lines[block.first].text.startswith("©")
        )
        if (is_sidebar or is_legal_notice) and sum_over_block(
            text, block
        ) < sum_over_block(text, article):
            boilerplate.add(block)

    # The article never resumes after the comments or the page footer.
    cutoffs = [block.first for block in records if block.first >= intro_end]
    cutoffs += [
        block.first
        for block in after_lead
        if block.role == "footer" and block.parent.tag in ("html", "body")
    ]
    return [
        *get_line_ranges(boilerplate),
        *_find_comment_sections(lines, after_lead),
        (min(cutoffs, default=n_lines), n_lines),
    ]


def _find_entry_lists(lines: list[Line], blocks: list[Element]) -> list[Element]:
    """Find containers with only teasers or only entries ending in a date, author or link, plus an optional heading."""
    entries = defaultdict(list)
    for block in blocks:
        if (
            block.stop - block.first < 2
            or (block.tag in PROSE_TAGS and block.tag != "li")
            or block.tag in ("td", "section")
        ):
            continue
        first = lines[block.first]
        last = lines[block.stop - 1]
        if (
            first.block.tag in HEADING_TAGS
            and _is_outgoing_link(first)
            and block.stop - block.first <= _TEASER_LINES
        ):
            entries[block.parent, block.tag, "teaser"].append(block)
        elif (last.attributed or last.link_chars == len(last.text)) and len(
            last.text
        ) < SHORT_LINE:
            if not is_sentence(last):
                entries[block.parent, block.tag, "remark"].append(block)

    def contains_only(container: Element, siblings: list[Element]) -> bool:
        n_lines = sum(entry.stop - entry.first for entry in siblings)
        has_heading = (
            container.first < siblings[0].first
            and lines[container.first].block.tag in HEADING_TAGS
        )
        return (
            len(siblings) > 1
            and n_lines + has_heading == container.stop - container.first
        )

    return [
        container
        for (container, *_), siblings in entries.items()
        if contains_only(container, siblings)
    ]


def _is_outgoing_link(line: Line) -> bool:
    """Return whether the entire line is a link to another page."""
    return bool(line.target) and not line.target.startswith("#") and not line.bare_chars


def _find_control_containers(
    lines: list[Line],
    blocks: list[Element],
    headline: int,
    article: Element,
    text: PrefixSums,
) -> list[Element]:
    """The prompts of input fields, the notices over a choice of buttons, and the labels of embedded adverts.

    A control belongs to the innermost box around it that has text. That box must have less than the story before it.
    """
    child_controls = defaultdict(Counter)
    containers = []
    for block in reversed(blocks):
        if not block.controls and block not in child_controls:
            continue
        controls = child_controls.pop(block, Counter()) + Counter(block.controls)
        n_chars = sum_over_block(text, block)
        if not n_chars:
            child_controls[block.parent] += controls
        elif (
            block.tag not in PROSE_TAGS
            and block.role not in _PAGE_CONTAINER_TAGS
            and n_chars < text[block.first] - text[headline]
        ):
            n_lines = block.stop - block.first
            is_outside = block.first >= article.stop and not block.in_article
            is_short = n_chars < SHORT_BLOCK or (is_outside and n_lines < _PROMPT_LINES)
            is_label = (
                n_lines == 1
                and n_chars <= _LABEL_CHARS
                and " " not in lines[block.first].text
            )
            is_prompt = controls["field"] or (controls["button"] > 1 and is_outside)
            is_code = lines[block.first].block.tag == "pre"
            if not is_code and (
                controls["reply"]
                or (is_prompt and is_short)
                or (controls["embed"] and is_label)
            ):
                containers.append(block)
    return containers


def _find_comment_sections(lines: list[Line], blocks: list[Element]) -> list[LineRange]:
    """Return line ranges of sections with a heading such as "3 comments".

    The heading must start its container or have no later sibling heading of equal or higher rank.
    """
    ranges, top_heading_by_parent = [], {}
    for block in reversed([block for block in blocks if block.tag in HEADING_TAGS]):
        top_heading = top_heading_by_parent.get(block.parent, "h7")
        if (
            block.first == block.parent.first or block.tag < top_heading
        ) and is_comments_heading(lines[block.first].text):
            ranges.append((block.first, block.parent.stop))
        top_heading_by_parent[block.parent] = min(top_heading, block.tag)
    return ranges
