"""The pages here, their reader comments and their broken markup included, are made up for the tests."""

import html
import math
import random
import re
from statistics import pvariance

import numpy as np
import pytest

from tests.llm.corpus import evaluate_text_column, generate_text, read_parquet_rows
from tests.support import assert_rows
from weighbridge.llm import main_text as extraction
from weighbridge.llm.line_weights import WeightedLines
from weighbridge.llm.main_text import (
    gaussian_smooth,
    extract_main_text,
    extract_page_text,
    two_means_threshold,
)
from weighbridge.llm.queries import page_main_texts

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    "Next",
    generate_text(2, 45),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST = "<p>{1}</p><p>{2}</p>".format(*BLOCKS)
SECOND = "<h2>{3}</h2><p>{4}</p><p>{5}</p>".format(*BLOCKS)
ARTICLE_HTML = TITLE + FIRST + SECOND
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 2)}</a>' for i in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">user</a><p>{generate_text(i, 150)}</p></div>'
    for i in range(3, 7)
)
BLURB = generate_text(9, 9)
AD_HTML = '<div><a href="/buy"><img src="x"></a><span>Buy</span> <b>now</b>, <i>half</i> <span>price</span></div>'
OTHER = f"<p>{generate_text(3, 80)}</p>"
UNDER_H2 = ARTICLE_HTML.replace("h1>", "h2>")
HEAD = f"<title>{BLOCKS[0]} | Site</title>"
LOGO = '<h1><a href="/">Site</a></h1>'
COMMENTS_WITH_CITE = "".join(
    f"<li><div><cite>user</cite> says:</div><p>{generate_text(i, 60)}</p>"
    for i in range(3, 6)
)
COMMENTS_WITH_BYLINE = "".join(
    f"<div><b>user</b> <span>2 May</span><p>{generate_text(i, 60)}</p></div>"
    for i in range(3, 6)
)
COMMENTS_WITH_REPLY_LINK = f'<div>{OTHER}<a href="#answer">Antworten</a></div>' * 3
COMMENTS_WITH_TRAILING_DATE = (
    f"<div>{OTHER}<div><cite>user</cite>, <time>2 May</time></div></div>" * 3
)
RELATED_ARTICLES = f'<div><h3><a href="/other">A pick</a></h3>{OTHER}</div>' * 2
REPLY_FORM = "<form><textarea></textarea><button>Send</button></form>"
NOTE = f"<p>{generate_text(4, 50)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{generate_text(8, 200)}</p></aside></main><footer>{BLURB}</footer>",
    "class names": f'<div id="topNav">{LINKS}</div><div class="cookie-notice"><p>{generate_text(8, 90)}</p></div>'
    f'<div class="post has-comments">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div>',
    "no hints at all": f"<div>{LINKS}</div><div><p>{BLURB}</p></div><div>{ARTICLE_HTML}</div><div>{LINKS}{BLURB}</div>",
    "long unnamed neighbours": f"<main><div><p>{generate_text(7, 130)}</p></div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>Replies</h3>{COMMENTS_HTML}</div><div><p>{generate_text(8, 70)}</p></div></main>",
    "lead apart": f"<div>{LINKS}</div>{TITLE}{FIRST}<div class=rest>{SECOND}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><b>{BLURB}</b><tr><td>{BLURB}</table>",
    "clutter within": f'<article><header>{TITLE}<p>By someone</p></header>{FIRST}<div class="ad">{BLURB}</div>'
    f'<span class="sponsor">{BLURB}</span><div hidden>{BLURB}</div><script>let s = "<p>x</p>"</script>{SECOND}{LINKS}'
    f'<form><label>{BLURB}</label></form><section class="comment-list">{COMMENTS_HTML}</section></article>',
    "sections": f"<div>{LINKS}</div>{TITLE}<section>{FIRST}</section><section>{SECOND}</section><div>{BLURB}</div>",
    "labelled wrappers": f'<form><div class="sidebar-left"><div class="sidebar">{BLURB}</div><div>{ARTICLE_HTML}</div></form>',
    "teasers": f"<article><h2>Other</h2><p>{BLURB}</p></article><article>{ARTICLE_HTML}</article>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <br>'.join(BLOCKS)}</div><div>{BLURB}</div>",
    "never closed": f"<head><title>x</title><nav>{LINKS}<article><b>{ARTICLE_HTML.replace('</p>', '')}<a href='cut",
    "bare": ARTICLE_HTML,
    "ad-free body": f'{LINKS}<article>{TITLE}<div class="story-body ad-free">{FIRST}{SECOND}</div></article>',
    "social body": f'{LINKS}{TITLE}<div class="entry-content social-enabled">{FIRST}{SECOND}</div><div>{BLURB}</div>',
    "misnamed body": f'<div>{LINKS}</div>{TITLE}<div class="widget">{FIRST}{SECOND}</div><footer>{BLURB}</footer>',
    "parts of a paper": f'<article>{TITLE}<section id="related-work">{FIRST}</section>'
    f'<section id="discussion">{SECOND}</section></article>',
    "lead in the header": f"<header>{BLURB}</header><article><header>{TITLE}{FIRST}</header>{SECOND}</article>",
    "split text": f'{LINKS}<div class="intro">{TITLE}{FIRST}</div><div class="more">{SECOND}</div><div>{BLURB}</div>',
    "nested comments": f"<article>{ARTICLE_HTML}<article><p>{generate_text(3, 900)}</p></article><article>Nice.</article></article>",
    "advert in a line": ARTICLE_HTML.replace(
        "Short.", f'Short.<span class="ad">{BLURB}</span>'
    ),
    "unnamed advert": f"<article>{TITLE}{FIRST}{AD_HTML}{SECOND}</article>",
    "advert before the end": ARTICLE_HTML.replace(
        "<p>The end.", f'<div class="ad"><h3>Offer</h3></div>{AD_HTML}<p>The end.'
    ),
    "a box for each block": f"<div>{LINKS}</div><div>{''.join(f'<div><p>{block}</p></div>' for block in BLOCKS)}</div>",
    "boxed caption": f"<div>{LINKS}</div><div>{ARTICLE_HTML.replace('<p>Short.</p>', '<div>Short.</div>')}</div>",
    "own header": f'{LINKS}<div><div class="post-header">{TITLE}</div><div class="text">{FIRST}{SECOND}</div></div>',
    "named boxes": f'<div>{ARTICLE_HTML}<h3>Share</h3>{LINKS}<div class="comments-section"><p>{generate_text(5, 90)}</p></div></div>'
    f'<div id="sidebar-right"><p>{generate_text(6, 90)}</p></div>',
    "boxed ending": f"<article>{ARTICLE_HTML.replace('<p>The end.</p>', '<div><div>The end.</div></div>')}</article>{BLURB}",
    "title in the banner": f"{HEAD}<header><nav>{LINKS}</nav>{TITLE}</header><main>{FIRST}{SECOND}</main>",
    "site in the banner": f"{HEAD}<header><h1>Site</h1></header><div>{UNDER_H2}</div>",
    "logo and motto": f"{HEAD}<div>{LOGO}{OTHER}</div><div>{UNDER_H2}</div>",
    "logo over the title": f"<div>{LOGO}</div><div>{LINKS}</div><div>{ARTICLE_HTML}</div>",
    "h1 of a late box": f"<div>{UNDER_H2}</div><div><h1>About us</h1><p>{BLURB}</p></div>",
    "all in one form": f"<form><div>{LINKS}</div><div>{UNDER_H2}</div></form>",
    "misnamed article": f'<article class="post social-share">{ARTICLE_HTML}</article><div>{generate_text(3, 300)}</div>',
    "main by role": f'<div role="main">{ARTICLE_HTML}</div><div>{OTHER}</div>',
    "article by role": f'<div role="banner">{OTHER}</div><div role="article">{ARTICLE_HTML}</div><div>{OTHER}</div>',
    "article by microdata": f'<div itemtype="https://schema.org/NewsArticle">{ARTICLE_HTML}</div><div>{OTHER}</div>',
    "comment by microdata": f'<div>{ARTICLE_HTML}</div><div itemprop="comment">{OTHER}</div>',
    "spoken label": f'<article>{TITLE}{FIRST}<div aria-label="Advertisement">{BLURB}</div>{SECOND}</article>',
    "hidden from readers": f'<article>{ARTICLE_HTML}<div aria-hidden="true">{OTHER}</div></article>',
    "overlay": f'<div>{ARTICLE_HTML}</div><div style="position: fixed">{OTHER}<button>OK</button></div>',
    "attributed comments": f"<div>{ARTICLE_HTML}</div><ol>{COMMENTS_WITH_CITE}</ol>",
    "comments without links": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_WITH_BYLINE}</div>",
    "announced comments": f"<article>{ARTICLE_HTML}<section><h2>Comments (1)</h2>{OTHER}</section></article>",
    "after the footer": f"<div>{ARTICLE_HTML}</div><footer>{BLURB}</footer><div>{OTHER}</div>",
    "unnamed sidebar": f"<div><div>{ARTICLE_HTML}</div><div><h3>About</h3>{OTHER}{LINKS}</div></div>",
    "bare copyright": f"<body>{ARTICLE_HTML}<p>© 2020 Site. All rights reserved.</p></body>",
    "long copyright": f"<div>{ARTICLE_HTML}</div><div><p>© 2020 Site. {generate_text(4, 60)}</p></div>",
    "address": f"<div>{ARTICLE_HTML}</div><address>{generate_text(4, 50)}</address>",
    "story in two articles": f"<main>{TITLE}<article>{FIRST}</article><article>{SECOND}</article>"
    f"<div><article>{OTHER}</article></div></main>",
    "comments closed by links": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS_WITH_REPLY_LINK}</div>",
    "comments closed by dates": f"<div>{ARTICLE_HTML}</div><div><h3>Stimmen</h3>{COMMENTS_WITH_TRAILING_DATE}</div>",
    "comments over a form": f"<article>{ARTICLE_HTML}<section><h3>Stimmen</h3>{NOTE}<p>Ja.{REPLY_FORM}</section></article>",
    "linked teasers": f"<div>{ARTICLE_HTML}</div><div><h2>More</h2>{RELATED_ARTICLES}</div>",
    "prompt after": f"<div>{ARTICLE_HTML}</div><div><h3>Keep up</h3>{NOTE}<form><input type=email></form></div>",
    "prompt within": f"<article>{TITLE}{FIRST}<div><h3>Keep up</h3><p>{BLURB}</p><input></div>{SECOND}</article>",
    "choice of buttons": f"<div>{ARTICLE_HTML}</div><div>{NOTE}<div><button>Yes</button><button>No</button></div></div>",
    "labelled frame": f"<article>{TITLE}{FIRST}<div>Anzeige<iframe src=x></iframe></div>{SECOND}</article>",
    "row of tags": f"<article>{ARTICLE_HTML}<div>Tags: <a href=1>a</a>, <a href=2>b</a>, <a href=3>c</a></div></article>",
    "previous and next": f"<div>{ARTICLE_HTML}<p><a href=1>« Previous</a> | <a href=2>Next »</a></p></div>",
    "trail of links": f"<div><p><a href=/>Home</a> &gt; <a href=2>News</a> &gt; <a href=3>Asia</a></p>{UNDER_H2}</div>",
    "anchor in a heading": ARTICLE_HTML.replace(
        "Next<", "Next<a href=#next aria-hidden=true>¶</a><"
    ),
    "comments as the last section": f"<body>{ARTICLE_HTML}<hr><h2>3 comments</h2><div>{OTHER}</div>{NOTE}</body>",
}
# Parts of articles that look like their surroundings, and the lines of each.
BOILERPLATE_LOOKALIKES = {
    "links in a sentence": (
        "<p>It is <b>a</b> <a href=x>town</a> in <a href=y>Spain</a>, <i>near</i> <a href=z>Lugo</a>.</p>",
        ["It is a town in Spain, near Lugo."],
    ),
    "caption": (
        "<figure><a href=x><picture><source><source><img></picture></a><figcaption>A view</figcaption></figure>",
        ["A view"],
    ),
    "timeline": (
        f"<div><time>2 May</time>{OTHER}</div>" * 2,
        ["2 May", generate_text(3, 80)] * 2,
    ),
    "interview": (
        f"<div><b>Q</b> <i>Why</i>{OTHER}</div>" * 2,
        ["Q Why", generate_text(3, 80)] * 2,
    ),
    "on comments": (
        f"<section><h2>Comments in code</h2>{OTHER}</section>",
        ["Comments in code", generate_text(3, 80)],
    ),
    "section called comments": (
        f"<h2>Comments</h2>{OTHER}",
        ["Comments", generate_text(3, 80)],
    ),
    "list of picks": (RELATED_ARTICLES, ["A pick", generate_text(3, 80)] * 2),
    "cited quotations": (
        f"<blockquote>{OTHER}<cite>Someone</cite></blockquote>" * 2,
        [generate_text(3, 80), "Someone"] * 2,
    ),
    "code with buttons": (
        "<div><button>Copy</button><button>Run</button><pre>ls</pre><script></script></div>",
        ["ls"],
    ),
    "check list": (
        "<div><p>To do</p><input type=checkbox> Pack</div>",
        ["To do", "Pack"],
    ),
    "captioned video": (
        "<figure><iframe src=x></iframe><figcaption>Trailer</figcaption></figure>",
        ["Trailer"],
    ),
    "form amid the text": (REPLY_FORM, []),
    "linked facts": (
        "<ul><li>Borders: <a href=x>Spain</a>, <a href=y>France</a></ul>",
        ["Borders: Spain, France"],
    ),
    "quotation with a footer": (
        f"<blockquote>{OTHER}<footer>Someone</footer></blockquote>",
        [generate_text(3, 80)],
    ),
}
PAGE_TEMPLATES = [
    "<article>{}{}</article>",
    "<div>{}{}</div>",
    "<div>{}</div><div>{}</div>",
    "{}{}",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_article_and_nothing_else(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
@pytest.mark.parametrize("part", BOILERPLATE_LOOKALIKES)
def test_what_only_looks_like_clutter_stays(part, frame):
    markup, lines = BOILERPLATE_LOOKALIKES[part]
    page = f"<div>{LINKS}</div>{frame.format(TITLE, FIRST + markup + SECOND)}<footer>{BLURB}</footer>"
    assert extract_page_text(page).split("\n") == [*BLOCKS[:3], *lines, *BLOCKS[3:]]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{BLURB}</footer>", ""),
        (f'<div class="ad">{BLURB}</div><article><h1></h1><p></article>', ""),
        (
            f'<div class="ad">{generate_text(1, 90)}</div><article><h1>A</h1><p>A</article>',
            "A\nA",
        ),
        (
            f'<article><h1>Brief</h1><p>Two words.</article><div id="comments">{COMMENTS_HTML}</div>',
            "Brief\nTwo words.",
        ),
        ('<pre><span class="ad">a</span> <i>=</i> <b>1</b><b>;</b></pre>', "a = 1;"),
        ("just  text &am", "just text &am"),
        (
            "<p> a\n\t<i>b</i>c&nbsp;&lt;d&gt; &amp;amp; &#233;&#x1F600;<br>e<!-- f --></p>",
            "a bc <d> &amp; é😀 e",
        ),
        ("</div></p><![odd]><p>1 < 2</b></p></html>", "1 < 2"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("<div><b>" * 20_000 + "deep", "deep"),
        ("<h1>A</h1><p>B" + "<div><input>" * 20_000, "A\nB"),
        ("<p>one more paragraph" * 20_000, "\n".join(["one more paragraph"] * 20_000)),
    ],
    ids=lambda text: text[:20],
)
def test_odd_pages(page, expected):
    assert extract_page_text(page) == expected


def test_a_dated_table_after_the_lead_does_not_end_the_article():
    table = f"<table>{'<tr><td><time>2 May</time><td>Opened' * 2}</table>"
    found = extract_page_text(
        f"<div>{TITLE}{FIRST}</div><div>{SECOND}{table}{OTHER}</div>"
    ).split("\n")
    assert found == [*BLOCKS, *["2 May", "Opened"] * 2, generate_text(3, 80)]


@pytest.mark.parametrize(
    "control", [REPLY_FORM, "<input>", "<button>A</button><button>B</button>"]
)
def test_a_body_that_ends_in_a_control_stays(control):
    found = extract_page_text(
        f"<div>{TITLE}{FIRST}</div><div>{SECOND}{OTHER}{control}</div>"
    ).split("\n")
    assert found == [*BLOCKS, generate_text(3, 80)]


def test_a_box_named_after_the_site_is_not_the_article():
    page = f"<title>Some other words | Site</title><div>{UNDER_H2}</div><div><h3>Site</h3>{OTHER}</div>"
    assert extract_page_text(page).split("\n")[: len(BLOCKS)] == BLOCKS


def test_any_soup_of_tags_gives_some_of_its_own_lines():
    rng = random.Random(1)
    tags = "h1 h2 title article main form footer header div p li tr time cite svg body".split()
    pieces = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        HEAD,
        TITLE,
        LOGO,
        LINKS,
        OTHER,
    ]
    pieces += [
        "<a href>",
        "<b role=main>",
        "<div role itemtype aria-label style>",
        "Comments",
        "© x",
        " ",
    ]
    pieces += [
        REPLY_FORM,
        "<input type>",
        "<button></button>",
        "<iframe></iframe>",
        RELATED_ARTICLES,
        COMMENTS_WITH_REPLY_LINK,
    ]
    for _ in range(1000):
        page = "".join(rng.choices(pieces, k=rng.randrange(25)))
        assert set(extract_page_text(page).splitlines()) <= {
            line.text for line in extraction.parse_lines(page)[0]
        }


def test_smoothing_and_threshold():
    smoothed = gaussian_smooth(np.array([0, 0, 1.0, 0, 0]), sigma=1)
    assert smoothed == pytest.approx([0.1353, 0.6065, 1, 0.6065, 0.1353], 1e-3)
    assert two_means_threshold(np.array([0.2, 5, 1, 0.5, 4.2, 6])) == 4.2


@pytest.mark.parametrize(
    "step, idle, layouts",
    [
        (
            "gaussian_smooth",
            lambda values, sigma: values,
            ["boxed caption", "boxed ending"],
        ),
        (
            "two_means_threshold",
            lambda values: 0,
            ["class names", "table", "split text", "nested comments"],
        ),
    ],
)
def test_neither_step_can_be_spared(monkeypatch, step, idle, layouts):
    monkeypatch.setattr(extraction, step, idle)
    assert all(
        extract_page_text(LAYOUTS[layout]).split("\n") != BLOCKS for layout in layouts
    )


def generate_nested_containers(rng, path, lines):
    """Nested boxes of paragraphs. Each line is noted with its text, its ratio and the boxes around it."""
    parts = []
    for number in range(rng.randint(2, 3)):
        if len(path) < 4 and rng.random() < 0.6:
            parts.append(generate_nested_containers(rng, (*path, number), lines))
        else:
            text = generate_text(len(lines), rng.choice([1, 2, 3, 8, 60]))
            n_bold = rng.randrange(3)
            lines.append((text, len(text) / (1 + n_bold), path))
            parts.append(f"<p>{'<b>' * n_bold}{text}</p>")
    return f"<center>{''.join(parts)}</center>"


def reference_extraction(lines):
    places = [0]
    for (_, _, before), (_, _, path) in zip(lines, lines[1:]):
        shared = max(
            n for n in range(min(len(before), len(path)) + 1) if before[:n] == path[:n]
        )
        places.append(places[-1] + len(before) + len(path) - 2 * shared)
    in_box = {
        path: sum(ratio for _, ratio, own in lines if own == path)
        for _, _, path in lines
    }
    totals = {
        place: min(in_box[path], 200) for place, (_, _, path) in zip(places, lines)
    }
    smoothed = [
        min(
            sum(
                own * math.exp(-((at - place) ** 2) / 2)
                for at, own in totals.items()
                if abs(at - place) <= 3
            ),
            200,
        )
        for place in places
    ]

    def scatter(threshold):
        clusters = [0, *(x for x in smoothed if x < threshold)], [
            x for x in smoothed if x >= threshold
        ]
        return sum(len(cluster) * pvariance(cluster) for cluster in clusters)

    threshold = min(smoothed, key=scatter)
    return [
        text for (text, _, _), density in zip(lines, smoothed) if density >= threshold
    ]


def test_pages_without_hints_match_plain_loops(monkeypatch):
    monkeypatch.setattr(
        extraction,
        "weigh_lines",
        lambda lines, _: WeightedLines(np.ones(len(lines)), None, None),
    )
    rng, n_dropped = random.Random(1), 0
    for _ in range(100):
        page, expected = generate_nested_containers(
            rng, (), lines := []
        ), reference_extraction(lines)
        assert extract_page_text(page).split("\n") == expected
        n_dropped += len(lines) - len(expected)
    assert n_dropped > 100


def test_null_and_very_long_pages_in_a_table(spark):
    pages = [
        None,
        f"<article>{TITLE}{SECOND * 5000}</article>",
        *[LAYOUTS["semantic"]] * 2,
    ]
    expected = [[""], [BLOCKS[0], *BLOCKS[3:] * 5000], BLOCKS, BLOCKS]
    assert [
        text.split("\n")
        for text in evaluate_text_column(spark, pages, extract_main_text("text"))
    ] == expected


def test_stored_pages_give_the_blocks_of_their_article(spark, data):
    expected = []
    for page in read_parquet_rows(data, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(page_main_texts(spark, data), expected)
