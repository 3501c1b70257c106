"""Classify HTML elements by their class names, id, ARIA attributes and microdata."""

from __future__ import annotations

import re
from collections.abc import Mapping

# Keywords that identify the boilerplate around an article.
_AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement adsbygoogle promo sponsor sponsored".split()
)
_COMMENT_KEYWORDS = frozenset("comment comments commentlist reply replies".split())
_BOILERPLATE_KEYWORDS = (
    _AD_KEYWORDS
    | _COMMENT_KEYWORDS
    | frozenset(
        "nav navbar menu breadcrumb breadcrumbs pagination header masthead "
        "footer copyright sidebar widget related share social banner cookie consent notice alert modal popup "
        "form login newsletter signup subscribe".split()
    )
)
# Keywords that only indicate a position or a generic container.
_LAYOUT_KEYWORDS = frozenset(
    "container wrapper wrap inner outer area section box bar list left right top bottom".split()
)
# Matches names such as ``has-sidebar`` or ``tag-social``, which describe an element's features or category, not its role.
_DESCRIPTIVE = re.compile(r"(?<![^\s_-])(?:has|with|without|no|tag|category)[_-]\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Maps ARIA roles to their equivalent semantic tags.
_ELEMENT_OF_ROLE = {
    "article": "article",
    "main": "main",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    **dict.fromkeys(["navigation", "menu", "menubar"], "nav"),
    **dict.fromkeys(["form", "search"], "form"),
    **dict.fromkeys(["dialog", "alert", "alertdialog"], "dialog"),
}
_ARTICLE_TYPE = re.compile(r"schema\.org/\w*(?:Article|BlogPosting)$")


def get_semantic_tag(tag: str, attributes: Mapping[str, str | None]) -> str:
    """Return the semantic tag implied by the element's ARIA role or microdata, falling back to ``tag``."""
    if (
        tag not in ("html", "body")
        and "itemtype" in attributes
        and _ARTICLE_TYPE.search(attributes["itemtype"] or "")
    ):
        return "article"
    return _ELEMENT_OF_ROLE.get(attributes.get("role"), tag)


def get_boilerplate_labels(
    attributes: Mapping[str, str | None],
) -> tuple[set[str], set[str]]:
    """Return the boilerplate keywords that end a name (``cookie-notice``) and those that occur earlier (``ad-free``)."""
    aria_label = (attributes.get("aria-label") or "").replace(" ", "-")
    names = " ".join(
        filter(None, [*map(attributes.get, ("class", "id", "itemprop")), aria_label])
    )
    tokenized = (
        map(str.lower, _WORD.findall(name))
        for name in _DESCRIPTIVE.sub("", names).split()
    )
    words = [
        [word for word in tokens if word not in _LAYOUT_KEYWORDS]
        for tokens in tokenized
    ]
    heads = {word for tokens in words for word in tokens[-1:]}
    modifiers = {word for tokens in words for word in tokens[:-1]}
    return heads & _BOILERPLATE_KEYWORDS, modifiers & _BOILERPLATE_KEYWORDS


def is_comments_heading(heading: str) -> bool:
    """Return whether the heading is just a comment section label, such as "Comments" or "3 replies"."""
    return heading.strip("0123456789 ():").lower() in _COMMENT_KEYWORDS


def is_ad(attributes: Mapping[str, str | None]) -> bool:
    """Return whether the element's attributes identify it as an ad."""
    return (
        "class" in attributes or "id" in attributes
    ) and not _AD_KEYWORDS.isdisjoint(get_boilerplate_labels(attributes)[0])
