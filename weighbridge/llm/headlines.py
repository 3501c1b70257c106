"""Detection of the headline that starts a page's article.

The first ``h1`` is unreliable: sites also use that element for their logo and for widgets after the
article, and some put the article's title in the page banner or in an ``h2``.
"""

from __future__ import annotations

import re

import numpy as np

from weighbridge.llm.html_lines import HEADING_TAGS, Element, Line

_HOMEPAGE_URL = re.compile(r"(?:https?:)?//[^/?#]+/?|/")
_TITLE_SEPARATOR = re.compile(" (?:[|·»–—-]|::) ")
# Minimum fraction of the page's trusted text that must follow a headline.
_MIN_SHARE_AFTER = 0.2


def is_logo(line: Line) -> bool:
    """Return whether the line is a heading outside the article that contains only a link to the home page."""
    is_linked_heading = (
        line.block.tag in HEADING_TAGS
        and line.target is not None
        and not line.bare_chars
    )
    return (
        is_linked_heading
        and not line.block.in_article
        and bool(_HOMEPAGE_URL.fullmatch(line.target))
    )


def find_headline(
    lines: list[Line], page: Element, trusted: np.ndarray, visible: np.ndarray
) -> int | None:
    """Return the line index of the article's headline, or None if there is none. Ties go to the first candidate.

    ``trusted`` flags lines with no boilerplate signals, and ``visible`` flags lines that have not been excluded.
    """
    headings = [
        i
        for i, line in enumerate(lines)
        if line.block.tag in HEADING_TAGS and visible[i]
    ]
    h1s = [i for i in headings if lines[i].block.tag == "h1"]
    if declared := [i for i in h1s if trusted[i] and lines[i].block.declared]:
        return declared[0]

    remaining_chars = np.cumsum((trusted * [len(line.text) for line in lines])[::-1])[
        ::-1
    ]
    early_headings = {
        i
        for i in headings
        if remaining_chars[i] >= _MIN_SHARE_AFTER * remaining_chars[0]
    }
    parts = _TITLE_SEPARATOR.split(page.attributes.get("title") or "")
    # For page titles like "Article | Site", use the first part as the article title unless another part is longer.
    article_title = (
        parts[0] if len(parts) > 1 and len(parts[0]) == max(map(len, parts)) else None
    )
    first_trusted = next((i for i in headings if trusted[i]), None)
    candidates_by_priority = (
        [i for i in h1s if trusted[i] and lines[i].text == article_title],
        [i for i in h1s if trusted[i] and (i in early_headings or i == first_trusted)],
        [
            i
            for i in headings
            if trusted[i] and i in early_headings and lines[i].text == article_title
        ],
        [i for i in h1s if i in early_headings and lines[i].text == article_title],
    )
    return next(
        (candidates[0] for candidates in candidates_by_priority if candidates), None
    )
