"""Tests for main text extraction across HTML layouts. Inline pages and comments are synthetic."""

import html
import re

import numpy as np
import pytest

from pitlake.llm.html_extraction import (
    cluster_threshold,
    extract_pages,
    gaussian_smooth,
    extract_page_text,
)
from pitlake.llm.queries import page_main_texts
from pitlake.operators.frames import from_records
from tests.llm.corpora import generate_prose, stored
from tests.support import assert_rows

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 45)
NOISE = generate_prose(3, 70)
BODY = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p><ul><li>Yes<li>No</ul><p>End.</p>"
TEXT = f"Title\n{FIRST}\nPart\n{SECOND}\nYes\nNo\nEnd."
LINKS = "".join(f'<div><a href="/{n}">Section {n}</a></div>' for n in range(8))
BOILERPLATE_SNIPPETS = (
    "<div><span><b>Today</b></span> <span><i>12°</i></span></div>" * 4
)
BODY_WITH_H2_TITLE = BODY.replace("h1>", "h2>")
COMMENTS = f'<div id="comments"><h2>Comments</h2>{f"<p>{NOISE}</p>" * 5}</div>'

PAGES = {
    "semantic": f"""<title>Site</title><script>let a = "<p>x</p>";</script><style>p {{}}</style>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{NOISE}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><form><p>{NOISE}</p></form><footer>{NOISE}</footer>""",
    "named": f"""<body class="with-ads"><div class="cookieNotice">{NOISE}</div>
        <div class="page has-sidebar"><div class="post">{BODY}<div class="ad-slot">{NOISE}</div>
        </div><div class="sidebar">{NOISE}</div></div><div hidden>{NOISE}</div></body>""",
    "unmarked": f"<div>{LINKS}{BOILERPLATE_SNIPPETS}</div><div>{BODY}</div><div>{LINKS}{BOILERPLATE_SNIPPETS}</div>",
    "unmarked_comments": f"<div><div>{BODY}</div><div><b>Ann</b><p>{NOISE}</p></div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}{BOILERPLATE_SNIPPETS}</table>",
    "flat": f"<body>{BOILERPLATE_SNIPPETS}{LINKS}{BODY}{LINKS}{BOILERPLATE_SNIPPETS}</body>",
    "in_a_form": f"<form><div>{LINKS}</div><div>{BODY}</div></form>",
    "in_a_form_with_low_title": f"<form><div>{BODY_WITH_H2_TITLE}</div></form>",
    "named_article": f'<article class="post comments-open">{BODY}</article>{COMMENTS}',
    "named_wrapper": f'<div class="sidebar-layout"><main>{BODY_WITH_H2_TITLE}</main></div>{COMMENTS}',
    "described": f'<div class="post tag-social with-sidebar">{BODY_WITH_H2_TITLE}</div>{COMMENTS}',
    "inline_adverts": f'<article>{BODY}<span class="ad">Buy</span><ins id="ad-2">Buy</ins>',
    "custom_element": f'<article>{BODY}<x-box class="comments"><p>{NOISE}</p></x-box></article>',
    "heading_anchor": "<article>" + BODY.replace("<h2>", '<h2 id="related-work">'),
    "titled_advert": f'<article class="promo"><h1>Buy</h1></article><article>{BODY}</article>',
    "own_header": "<article><header><h1>Title</h1><p>By Ann</p></header>" + BODY[14:],
    "damaged": f"</div></p><![odd]><article><b>{BODY}<!-- note --></i><a hre",
}


@pytest.mark.parametrize("page", PAGES.values(), ids=PAGES)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_page_text(page) == TEXT


OPENING = f"<div><h1>Title</h1><p>{FIRST}</p></div>"
SEQUEL = f"<div><p>{SECOND}</p></div>"
REMARK = generate_prose(4, 25)
SPLIT_PAGES = {
    "siblings": f"<div>{OPENING}{SEQUEL}</div>",
    "in_the_body": f"<body>{OPENING}{SEQUEL}</body>",
    "wrapped": f"<div><div>{OPENING}</div><div>{SEQUEL}</div></div>",
    "around_an_advert": f'<div>{OPENING}<div class="ad">{NOISE}</div>{SEQUEL}</div>',
    "around_links": f"<div>{OPENING}<div>{LINKS}</div>{SEQUEL}</div>",
    "signed_comment": f"<div>{OPENING}{SEQUEL}<div><b>Ann</b><p>{REMARK}</p></div></div>",
    "quoted_comment": f"<div>{OPENING}{SEQUEL}<div><p>Ann says:</p><p>{REMARK}</p></div></div>",
    "titled_comments": f"<div>{OPENING}{SEQUEL}<h2>3 replies</h2><div><p>{REMARK}</p></div></div>",
    "notice_before": f"<div><div><p>{REMARK}</p></div>{OPENING}{SEQUEL}</div>",
    "notice_after": f"<div>{OPENING}{SEQUEL}<div><p>© {REMARK}</p></div></div>",
}


@pytest.mark.parametrize("page", SPLIT_PAGES.values(), ids=SPLIT_PAGES)
def test_extracts_full_article_split_across_divs(page):
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}"


def test_keeps_short_paragraphs_in_separate_divs():
    page = f"<div>{OPENING}{'<div><p>No.</p></div>' * 5}{BOILERPLATE_SNIPPETS}</div>"
    assert extract_page_text(page) == f"Title\n{FIRST}" + "\nNo." * 5


def test_decodes_html_entities_and_collapses_whitespace():
    page = '<article><p> Fish &amp;\n\t<a href="/c">ch</a>ips&#33; &lt;b&gt;</p><p>a<br>b</p>'
    assert extract_page_text(page) == "Fish & chips! <b>\na\nb"


def test_long_deeply_nested_pages_are_not_truncated():
    assert extract_page_text("<div>" * 5_000 + f"<p>{FIRST}" * 2_000) == "\n".join(
        [FIRST] * 2_000
    )


def test_smoothing_preserves_constant_signal_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(2, 3.0), 2) == pytest.approx([3, 3])
    assert 1 < cluster_threshold(np.array([0, 1, 0.5, 5, 6, 4])) < 4


def test_extracts_text_for_every_row_and_preserves_other_columns(spark):
    pages = [
        (1, None),
        (None, ""),
        (2, f"<nav>{NOISE}</nav>"),
        (3, "plain"),
        (3, "plain"),
    ]
    df = from_records(spark, pages, "id int, html string").selectExpr(
        "*", "'old' AS text"
    )
    assert_rows(
        extract_pages(df), [(1, ""), (None, ""), (2, ""), (3, "plain"), (3, "plain")]
    )


def test_sample_page_text_matches_article_element(spark, medium_exports):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = stored(medium_exports, "pages", "page_id", "html")
    expected = [
        (page_id, extract_article_text(page), len(extract_article_text(page)))
        for page_id, page in pages
    ]
    assert_rows(page_main_texts(spark, medium_exports).drop("url"), expected)
