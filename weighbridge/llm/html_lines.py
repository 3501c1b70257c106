"""Parse a web page into lines of visible text using the standard library's event-based HTML parser.

A line is the text between two block boundaries, so the result does not depend on how the source
was wrapped. Malformed markup is tolerated: unclosed elements end with their parent or the document.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from weighbridge.llm.html_names import is_ad, get_semantic_tag

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article section div center td hr address details summary hgroup "
    "nav menu header footer aside form fieldset legend dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video select textarea button".split()
)
# Control type for each interactive tag, and the input types that do not accept text.
_CONTROLS = {
    "textarea": "reply",
    "input": "field",
    "button": "button",
    "iframe": "embed",
    "script": "embed",
}
_TEXTLESS_INPUTS = frozenset(
    "hidden checkbox radio range color submit reset button image".split()
)
# Open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits. Truncating to eight is safe, as that already exceeds the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = None  # Enclosing block element.
    first: int = 0  # The element spans ``lines[first:stop]``.
    stop: int = 0
    n_tags: int = 0  # Number of nested start tags, excluding prose tags.
    n_links: int = 0
    controls: list[str] = field(
        default_factory=list
    )  # Control types in this block, excluding nested blocks.
    unseen: bool = False
    target: str | None = None  # The href of this element or its enclosing link.
    role: str = "html"  # Equivalent semantic tag.
    in_article: bool = False
    declared: bool = (
        False  # Whether this element or an ancestor has the article or main role.
    )


class Line(NamedTuple):
    text: str
    n_tags: int  # Number of tags within the line, plus one for its block.
    n_links: int
    link_chars: int
    bare_chars: int  # Number of characters outside any inline element.
    target: str | None  # The href of the line's last link.
    attributed: bool  # Whether the line has date or author markup.
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the non-empty lines and the block elements in document order.

    The first block is the document root, which holds the page ``title`` in its attributes.
    """
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Element("html", {})]
        self._open = [self.blocks[0]]
        self._n_open = Counter()
        self._title: list[str] = []
        self._n_tags = self._n_links = 0
        self._begin_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                current_tag := self._block().tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
        elif tag == "br":
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        # Ignore syntax-highlighting tags inside <pre>, which do not reflect page structure.
        self._n_tags += (
            tag not in PROSE_TAGS
            and tag not in ("br", "td")
            and not self._n_open["pre"]
        )
        if tag in _CONTROLS and not (
            tag == "input"
            and (dict(attrs).get("type") or "").lower() in _TEXTLESS_INPUTS
        ):
            self._block().controls.append(_CONTROLS[tag])
        if tag not in _VOID_TAGS:
            self._begin(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if current.tag == "title" and not self._n_open["svg"]:
            self._title.append(data)
        if current.unseen:
            return
        self._parts.append(data)
        if not data.isspace():
            self._after_break = False
            self._attributed |= self._n_open["time"] + self._n_open["cite"] > 0
            if current.target is not None:
                self._link_chars, self._target = (
                    self._link_chars + len(" ".join(data.split())),
                    current.target,
                )
            elif current.tag in _BLOCK_TAGS:
                self._bare_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def updatepos(self, i: int, j: int) -> int:
        """Avoid the cost of tracking source line numbers, which are unused."""
        return j

    def close(self) -> None:
        # Do not emit a truncated trailing tag or comment as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self.blocks[0].stop = len(self.lines)
        self.blocks[0].attributes["title"] = " ".join("".join(self._title).split())

    def _block(self) -> Element:
        current = self._open[-1]
        return current if current.tag in _BLOCK_TAGS else current.parent

    def _begin(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        self._n_links += "href" in attributes
        element = Element(
            tag,
            attributes,
            self._block(),
            len(self.lines),
            0,
            -self._n_tags,
            -self._n_links,
        )
        hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style") or "")
        )
        hidden |= tag not in _BLOCK_TAGS and attributes.get("aria-hidden") == "true"
        # Drop inline ads here, since they have no line of their own to classify later.
        is_inline_ad = (
            tag not in _BLOCK_TAGS
            and not (self._n_open["pre"] or self._n_open["code"])
            and is_ad(attributes)
        )
        element.unseen = parent.unseen or tag in _SKIPPED_TAGS or hidden or is_inline_ad
        element.target = (
            (attributes["href"] or "") if "href" in attributes else parent.target
        )
        element.role = get_semantic_tag(tag, attributes) if attributes else tag
        element.in_article = parent.in_article or element.role == "article"
        element.declared = parent.declared or element.role in ("article", "main")
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self.blocks.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline tag never closes a block."""
        while tag in _BLOCK_TAGS or self._open[-1].tag not in _BLOCK_TAGS:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.stop = len(self.lines)
            element.n_tags += self._n_tags
            element.n_links += self._n_links
            self._n_open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            n_tags = 1 + self._n_tags - self._tags_before_line
            metadata = (self._target, self._attributed)
            link_stats = self._n_links - self._links_before_line, self._link_chars
            self.lines.append(
                Line(
                    text,
                    n_tags,
                    *link_stats,
                    self._bare_chars,
                    *metadata,
                    self._block(),
                )
            )
        self._begin_line()

    def _begin_line(self) -> None:
        self._parts: list[str] = []
        self._link_chars = self._bare_chars = 0
        self._target, self._tags_before_line, self._links_before_line = (
            None,
            self._n_tags,
            self._n_links,
        )
        self._after_break = self._attributed = False
